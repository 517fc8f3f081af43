-- The cohort's days alive and free of dialysis, ventilation, vasopressors and intensive care, out of 28.
-- uses: sepsis_cohort, treatment_timing
SELECT stay_id, ((1 - mortality_in) * greatest(round_even(28 - COLUMNS('free_days'), 0), 0))::INT
FROM (
    SELECT stay_id, mortality_in, rrt_time_d AS free_days_rrt_28, mv_time_d AS free_days_mv_28,
           vp_time_d AS free_days_vp_28, los_icu AS free_days_hosp_28
    FROM sepsis_cohort JOIN treatment_timing USING (stay_id)
)
