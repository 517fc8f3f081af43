-- Counts each treatment by predicted risk and hospital outcome, to check the raw pattern behind the estimates.
-- uses: analysis_table, severity_groups
WITH stays AS (
    SELECT mv_elig, rrt_elig, vp_elig, unnest([risk_bin, 'Overall']) AS risk_bin,
           if(mortality_in = 1, 'Died', 'Survived') AS mortality
    FROM analysis_table JOIN severity_groups USING (stay_id)
)
SELECT risk_bin, mortality, treatment, level, count(*) FILTER (arm = level) AS n, count(*) AS group_n,
       format('{:,} ({:.1f}%)', n, floor(1000 * n / group_n + 0.5) / 10) AS cell
FROM (SELECT *, unnest([0, 1]) AS level FROM stays UNPIVOT (arm FOR treatment IN (mv_elig, rrt_elig, vp_elig)))
WHERE risk_bin IS NOT NULL
GROUP BY risk_bin, mortality, treatment, level
