-- The 25 most common version 10 diagnoses of the cohort's admissions in each race group.
-- uses: sepsis_cohort, icd10_code_table
SELECT race_group, (row_number() OVER (PARTITION BY race_group ORDER BY count(*) DESC, icd_codes))::INT AS place,
       icd_codes AS icd_code, count(*) AS n_stays, n_stays / group_size AS share
FROM (SELECT *, count(*) OVER (PARTITION BY race_group) AS group_size FROM sepsis_cohort)
JOIN icd10_code_table USING (hadm_id)
GROUP BY race_group, group_size, icd_codes
QUALIFY place <= 25
