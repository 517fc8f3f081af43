-- Whether the risk score that defines the strata predicts hospital death equally well in each of them.
-- The area under the curve comes from the deaths' rank sum, with tied scores sharing their mean rank.
-- uses: risk_strata, discharge_outcomes
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM risk_strata JOIN discharge_outcomes USING (stay_id)
    WINDOW by_score AS (PARTITION BY race, prob_mort_start, prob_mort_end ORDER BY prob_mort)
)
SELECT race, prob_mort_start, prob_mort_end, count(*) AS n, sum(mortality_in)::BIGINT AS deaths,
       sum(prob_mort) AS expected_deaths, deaths / nullif(expected_deaths, 0) AS mortality_ratio,
       avg((mortality_in - prob_mort) ** 2) AS brier,
       (sum(mortality_in * mean_rank) - deaths * (deaths + 1) / 2) / nullif(deaths * (n - deaths), 0) AS auc
FROM ranked
GROUP BY race, prob_mort_start, prob_mort_end
