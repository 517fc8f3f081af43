-- Each cohort stay's days to a return to intensive care and to a readmission, and its first event within a year.
-- uses: sepsis_cohort
SELECT stay_id, race_group,
       (SELECT date_sub('microsecond', own.icu_outtime, min(icu_intime)) / 86400e6 FROM icustay_detail
        WHERE subject_id = own.subject_id AND hadm_id = own.hadm_id AND stay_id != own.stay_id
          AND icu_intime > own.icu_outtime) AS days_to_icu_return,
       days_to_readmission,
       CASE WHEN mortality_in = 1 THEN 'died_in_hospital'
            WHEN dischtime IS NULL THEN 'unknown'
            WHEN days_to_readmission <= 365 THEN 'readmitted'
            WHEN dod <= dischtime::DATE + 365 THEN 'died'
            ELSE 'none' END AS first_event
FROM (SELECT stay_id, race_group, mortality_in FROM sepsis_cohort)
JOIN icustay_detail own USING (stay_id),
LATERAL (
    SELECT date_sub('microsecond', own.dischtime, min(admittime)) / 86400e6 AS days_to_readmission FROM icustay_detail
    WHERE subject_id = own.subject_id AND hadm_id != own.hadm_id AND admittime > own.dischtime
)
