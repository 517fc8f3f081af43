-- Patients whose stay in the study, which is chosen by id, is not their earliest qualifying stay.
SELECT subject_id,
       first(stay_id ORDER BY hadm_id, hospstay_seq, icustay_seq, stay_id) AS study_stay_id,
       first(stay_id ORDER BY icu_intime, hadm_id, hospstay_seq, icustay_seq, stay_id) AS earliest_stay_id,
       count(*) AS n_candidates,
       date_sub('microsecond', min(icu_intime), first(icu_intime ORDER BY hadm_id, hospstay_seq, icustay_seq, stay_id))
           / 86400e6 AS days_apart
FROM icustay_detail JOIN stay_first_day USING (stay_id)
WHERE sepsis3 AND los_icu BETWEEN 1 AND 30
GROUP BY subject_id
HAVING study_stay_id != earliest_stay_id
