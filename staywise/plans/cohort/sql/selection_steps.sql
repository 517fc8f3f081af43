-- Every stay of positive length with the last selection step that it survives.
-- uses: stay_demographics
SELECT stay_id, subject_id, hadm_id, icu_intime, race_group,
       CASE WHEN sepsis3 IS NOT TRUE THEN 0
            WHEN los_icu NOT BETWEEN 1 AND 30 THEN 1
            WHEN row_number() OVER (PARTITION BY subject_id, sepsis3, los_icu BETWEEN 1 AND 30
                                    ORDER BY hadm_id, hospstay_seq, icustay_seq, stay_id) > 1 THEN 2
            WHEN race_group = 'Other' THEN 3
            ELSE 4 END AS last_step
FROM icustay_detail JOIN stay_demographics USING (stay_id) LEFT JOIN stay_first_day USING (stay_id)
WHERE los_icu > 0
