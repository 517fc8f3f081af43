-- Version 9 diagnosis codes that translation loses or makes ambiguous, with the admissions they touch.
SELECT icd_code, if(n_targets = 0, 'unmapped', 'ambiguous') AS problem, n_targets, count(*) AS n_rows,
       count(DISTINCT hadm_id) AS n_admissions
FROM (
    SELECT *, (SELECT count(DISTINCT icd10_code) FROM icd_crosswalk WHERE icd9_code = icd_code) AS n_targets
    FROM diagnoses_icd
)
WHERE icd_version = 9 AND icd_code IS NOT NULL AND n_targets != 1
GROUP BY icd_code, n_targets
