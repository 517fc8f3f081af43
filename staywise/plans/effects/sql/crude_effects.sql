-- Unadjusted differences between treated and untreated stays, for every configured outcome and stratum.
-- uses: stratified_arms
SELECT outcome, treatment, race, prob_mort_start, prob_mort_end,
       count(*) FILTER (a = 1) AS n_treated, count(*) FILTER (a = 0) AS n_untreated,
       avg(y) FILTER (a = 1) AS mean_treated, avg(y) FILTER (a = 0) AS mean_untreated,
       mean_treated - mean_untreated AS difference,
       sqrt(var_samp(y) FILTER (a = 1) / n_treated + var_samp(y) FILTER (a = 0) / n_untreated) AS se
FROM (
    UNPIVOT stratified_arms ON mortality_in, blood_yes, clabsi, cauti, ssi, vap, COLUMNS('free_days')
    INTO NAME outcome VALUE y
)
GROUP BY outcome, treatment, race, prob_mort_start, prob_mort_end
