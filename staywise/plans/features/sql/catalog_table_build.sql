-- Each stay of positive length with its code status and conditions, numbered as in the ordered CSV export.
-- uses: code_status_table, comorbidity_table
SELECT row_number() OVER (ORDER BY subject_id, hadm_id, stay_id) - 1 AS row_no, subject_id, hadm_id, stay_id,
       nullif(first_code, '') AS first_code, nullif(last_code, '') AS last_code, c.* EXCLUDE (hadm_id)
FROM icustay_detail
LEFT JOIN code_status_table USING (stay_id)
LEFT JOIN comorbidity_table c USING (hadm_id)
WHERE los_icu > 0
