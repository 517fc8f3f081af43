-- The cohort of the stays begun before 2021, against the cohort of all stays.
-- uses: sepsis_cohort, stay_demographics
WITH earlier AS (
    SELECT subject_id, first(stay_id ORDER BY hadm_id, hospstay_seq, icustay_seq, stay_id) AS old_stay_id
    FROM icustay_detail JOIN stay_first_day USING (stay_id)
    WHERE sepsis3 AND los_icu BETWEEN 1 AND 30 AND icu_intime < '2021-01-01'
    GROUP BY subject_id
)
SELECT subject_id, old_stay_id, stay_id AS new_stay_id,
       CASE WHEN old_stay_id IS NULL THEN 'insert' WHEN stay_id IS NULL THEN 'delete'
            WHEN old_stay_id = stay_id THEN 'unchanged' ELSE 'update' END AS change_type
FROM (SELECT * FROM earlier WHERE old_stay_id IN (SELECT stay_id FROM stay_demographics WHERE race_group != 'Other'))
FULL JOIN sepsis_cohort USING (subject_id)
