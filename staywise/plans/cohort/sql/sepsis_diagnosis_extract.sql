-- Distinct diagnoses of patients whose very first ICU stay had sepsis, a stated race and an outcome.
SELECT DISTINCT subject_id, icd_code, icd_version
FROM diagnoses_icd
WHERE subject_id IN (
    SELECT s.subject_id
    FROM icustay_detail s JOIN stay_first_day USING (stay_id) LEFT JOIN admissions USING (hadm_id)
    WHERE sepsis3 AND first_icu_stay AND first_hosp_stay
      AND race NOT IN ('UNKNOWN', 'UNABLE TO OBTAIN', 'PATIENT DECLINED TO ANSWER', 'OTHER')
      AND (discharge_location IS NOT NULL OR abs(date_sub('hour', icu_outtime, dod::TIMESTAMP)) < 96)
)
