-- Shows whether each treatment arm and race group occurs in every combination of outcome and predicted risk.
-- uses: analysis_table, severity_groups
WITH stays AS (
    SELECT *, unnest(['Overall', if(mortality_in = 1, 'Died', 'Survived')]) AS mortality
    FROM analysis_table JOIN severity_groups USING (stay_id)
    WHERE risk_bin IS NOT NULL
)
SELECT mortality, risk_bin, variable, level, count(*) FILTER (belongs) AS n, count(*) AS group_n,
       format('{:,} ({:.1f}%)', n, floor(1000 * n / group_n + 0.5) / 10) AS cell
FROM stays, LATERAL (VALUES
    ('mv_elig', 'absent', mv_elig = 0), ('mv_elig', 'present', mv_elig = 1),
    ('rrt_elig', 'absent', rrt_elig = 0), ('rrt_elig', 'present', rrt_elig = 1),
    ('vp_elig', 'absent', vp_elig = 0), ('vp_elig', 'present', vp_elig = 1),
    ('ethnicity_white', 'Racial-ethnic group', ethnicity_white = 0),
    ('ethnicity_white', 'White group', ethnicity_white = 1)
) AS levels(variable, level, belongs)
GROUP BY mortality, risk_bin, variable, level
