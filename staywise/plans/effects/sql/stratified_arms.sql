-- One row per analysis stay, stratum and treatment, with the stay's arm in `a`.
-- uses: analysis_table, risk_strata
SELECT t.*, race, prob_mort_start, prob_mort_end, treatment, a, other_treatments
FROM analysis_table t JOIN risk_strata USING (stay_id),
LATERAL (VALUES
    ('mv_elig', mv_elig, [rrt_elig, vp_elig]),
    ('rrt_elig', rrt_elig, [mv_elig, vp_elig]),
    ('vp_elig', vp_elig, [mv_elig, rrt_elig])
) AS treatments(treatment, a, other_treatments)
