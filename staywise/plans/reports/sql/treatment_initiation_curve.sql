-- The share of each race group that had started each treatment by every ICU day, to show delays in care.
-- uses: sepsis_cohort, treatment_eligibility, treatment_timing
WITH stay_days AS (
    SELECT race_group, treatment, given, coalesce(delay, 0) AS delay, unnest(generate_series(0, 30))::INT AS icu_day
    FROM sepsis_cohort JOIN treatment_eligibility USING (stay_id) JOIN treatment_timing USING (stay_id),
    LATERAL (VALUES
        ('mv', mech_vent, mv_init_offset_d_abs),
        ('rrt', rrt, rrt_init_offset_d_abs),
        ('vp', pressor, vp_init_offset_d_abs)
    ) AS treatments(treatment, given, delay)
)
SELECT treatment, race_group, icu_day, count(*) AS n, count(*) FILTER (given = 1 AND delay <= icu_day) AS n_started,
       n_started / n AS share
FROM stay_days
GROUP BY treatment, race_group, icu_day
