-- How outcomes shift if untreated survivors get all free days and any admission can have a hospital infection.
-- uses: analysis_table, treatment_timing
WITH stays AS (
    SELECT a.*, mv_time_d, rrt_time_d, vp_time_d,
           hadm_id IN (SELECT hadm_id FROM diagnoses_icd WHERE regexp_matches(icd_code, 'T80211|T83511|T814|J95851'))
               AS infected
    FROM analysis_table a JOIN treatment_timing USING (stay_id) JOIN icustay_detail USING (stay_id)
)
SELECT outcome, race_group, count(*) AS n, count(*) FILTER (study != alternative) AS n_changed,
       avg(study) AS mean_study, avg(alternative) AS mean_alternative
FROM stays, LATERAL (VALUES
    ('free_days_mv_28', free_days_mv_28, if(mortality_in = 0 AND mv_time_d IS NULL, 28, free_days_mv_28)),
    ('free_days_rrt_28', free_days_rrt_28, if(mortality_in = 0 AND rrt_time_d IS NULL, 28, free_days_rrt_28)),
    ('free_days_vp_28', free_days_vp_28, if(mortality_in = 0 AND vp_time_d IS NULL, 28, free_days_vp_28)),
    ('comb_noso', comb_noso, infected::INT)
) AS outcomes(outcome, study, alternative)
GROUP BY outcome, race_group
