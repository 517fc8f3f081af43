-- The age, comorbidity and predicted-risk groups of every analysis stay.
-- uses: analysis_table
SELECT stay_id,
       CASE WHEN admission_age >= 85 THEN '85 and higher' WHEN admission_age >= 75 THEN '75 - 84'
            WHEN admission_age >= 65 THEN '65 - 74' WHEN admission_age >= 45 THEN '45 - 64'
            WHEN admission_age >= 18 THEN '18 - 44' END AS age_cat,
       CASE WHEN charlson_cont BETWEEN 0 AND 3 THEN '0 - 3' WHEN charlson_cont BETWEEN 4 AND 6 THEN '4 - 6'
            WHEN charlson_cont BETWEEN 7 AND 10 THEN '7 - 10' WHEN charlson_cont > 10 THEN '11 and above'
            END AS charlson_cat,
       CASE WHEN charlson_cont BETWEEN 0 AND 5 THEN '0 - 5' WHEN charlson_cont BETWEEN 6 AND 10 THEN '6 - 10'
            WHEN charlson_cont BETWEEN 11 AND 15 THEN '11 - 15' WHEN charlson_cont > 15 THEN '16 and above'
            END AS charlson_band,
       CASE WHEN prob_mort < 0 THEN NULL WHEN prob_mort <= 0.06 THEN '0 - 6' WHEN prob_mort <= 0.11 THEN '7 - 11'
            WHEN prob_mort <= 0.21 THEN '12 - 21' WHEN prob_mort <= 1 THEN '> 21' END AS risk_bin
FROM analysis_table
