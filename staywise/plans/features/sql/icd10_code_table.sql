-- Each admission's distinct version 10 codes, own or translated.
SELECT hadm_id, icd_codes, max(icd_version) = 9 AS translated
FROM (
    SELECT hadm_id, icd_code AS icd_codes, icd_version FROM diagnoses_icd WHERE icd_version = 10
    UNION ALL
    SELECT hadm_id, icd10_code, icd_version FROM diagnoses_icd JOIN icd_crosswalk ON icd_code = icd9_code
    WHERE icd_version = 9
)
WHERE icd_codes IS NOT NULL
GROUP BY hadm_id, icd_codes
