-- Every analysis stay in each race and risk stratum that holds it.
-- uses: sepsis_cohort, stay_demographics, risk_ranges
SELECT stay_id, unnest(['all', if(ethnicity_white = 1, 'white', 'non-white')]) AS race,
       prob_mort_start, prob_mort_end, oasis_prob AS prob_mort
FROM sepsis_cohort
JOIN stay_demographics USING (stay_id)
JOIN risk_ranges ON oasis_prob >= prob_mort_start AND oasis_prob < prob_mort_end
