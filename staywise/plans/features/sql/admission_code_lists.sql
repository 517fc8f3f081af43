-- Each admission's version 10 codes as one sorted list. The code system bounds its length, not the row count.
-- uses: icd10_code_table
SELECT hadm_id, string_agg(icd_codes, ',' ORDER BY icd_codes) AS code_list, count(*) AS n_codes
FROM icd10_code_table
GROUP BY hadm_id
