-- Effects on death and ICU-free days from comparing the arms within cells of like patients.
-- uses: stratified_arms
WITH predicted AS (
    SELECT outcome, treatment, race, prob_mort_start, prob_mort_end, a, y,
           coalesce(avg(y) FILTER (a = 1) OVER cell, avg(y) FILTER (a = 1) OVER stratum) AS q1,
           coalesce(avg(y) FILTER (a = 0) OVER cell, avg(y) FILTER (a = 0) OVER stratum) AS q0,
           least(greatest(avg(a) OVER cell, 0.05), 0.95) AS g
    FROM (UNPIVOT stratified_arms ON mortality_in, free_days_hosp_28 INTO NAME outcome VALUE y)
    WINDOW stratum AS (PARTITION BY outcome, treatment, race, prob_mort_start, prob_mort_end),
           cell AS (PARTITION BY outcome, treatment, race, prob_mort_start, prob_mort_end,
                                 other_treatments, sofa >= 6, (admission_age >= 65) IS TRUE)
)
SELECT outcome, treatment, race, prob_mort_start, prob_mort_end, count(*) AS n,
       if(min(y) < max(y), avg(q1 - q0), NULL) AS psi,
       if(min(y) < max(y), stddev_samp(a * (y - q1) / g - (1 - a) * (y - q0) / (1 - g) + q1 - q0) / sqrt(n), NULL) AS se
FROM predicted
GROUP BY outcome, treatment, race, prob_mort_start, prob_mort_end
