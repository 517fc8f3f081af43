-- The chance of each treatment by predicted risk, for survivors and the deceased, overall and by race.
-- uses: stratified_arms, risk_ranges
WITH strata AS (
    SELECT unnest(['white', 'non-white', 'all']) AS race, * FROM risk_ranges WHERE prob_mort_end - prob_mort_start < 1
), bars AS (
    SELECT *, unnest(['mv_elig', 'rrt_elig', 'vp_elig']) AS treatment,
           unnest(['Mechanical Ventilation', 'RRT', 'Vasopressor(s)']) AS treatment_name
    FROM (SELECT *, unnest([0, 1]) AS mortality_in FROM strata)
)
SELECT treatment, race, prob_mort_start, prob_mort_end, if(mortality_in = 1, 'Died', 'Survived') AS mortality,
       treatment_name, count(a) AS n, count(*) FILTER (a = 1) AS n_treated, 100 * avg(a) AS pct
FROM bars LEFT JOIN stratified_arms USING (treatment, race, prob_mort_start, prob_mort_end, mortality_in)
GROUP BY ALL
