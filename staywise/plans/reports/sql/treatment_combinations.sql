-- How often each combination of treatments occurs per race group and in all, with its mortality and free days.
-- uses: analysis_table
SELECT race AS race_group, mv_elig, rrt_elig, vp_elig, count(*) AS n,
       n / sum(count(*)) OVER (PARTITION BY race) AS share,
       avg(mortality_in) AS mortality_in_rate, avg(mortality_90) AS mortality_90_rate,
       avg(prob_mort) AS mean_prob_mort, avg(free_days_hosp_28) AS mean_free_days
FROM (SELECT *, unnest([race_group, 'All']) AS race FROM analysis_table)
GROUP BY race, mv_elig, rrt_elig, vp_elig
