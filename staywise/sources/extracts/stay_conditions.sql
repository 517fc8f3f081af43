-- Every stay of positive length with its code status and conditions, from the stored helper tables.
-- hospital_catalog and study_catalog are placeholders for the user's own catalogs.
DROP TABLE IF EXISTS study_catalog.stay_conditions;

CREATE TABLE study_catalog.stay_conditions AS
SELECT stay.subject_id, stay.hadm_id, stay.stay_id, status.first_code, status.last_code, conditions.* EXCEPT (hadm_id)
FROM hospital_catalog.icustay_detail AS stay
LEFT JOIN study_catalog.code_status_table AS status ON status.stay_id = stay.stay_id
LEFT JOIN study_catalog.comorbidity_table AS conditions ON conditions.hadm_id = stay.hadm_id
WHERE stay.los_icu > 0;

-- The last statement is what gets exported; its order holds across all files.
SELECT * FROM study_catalog.stay_conditions ORDER BY subject_id, hadm_id, stay_id;
