-- The cohort's laboratory values, vital signs and organ scores, with normal values where none can be believed.
-- uses: measurement_values
SELECT m.*, coalesce(sofa, 0) AS sofa, coalesce(respiration, 0) AS respiration,
       coalesce(coagulation, 0) AS coagulation, coalesce(liver, 0) AS liver,
       coalesce(cardiovascular, 0) AS cardiovascular, coalesce(cns, 0) AS cns, coalesce(renal, 0) AS renal
FROM (
    PIVOT measurement_values
    ON variable IN (po2_min, pco2_max, ph_min, lactate_max, glucose_max, sodium_min, potassium_max, cortisol_min,
                    hemoglobin_min, fibrinogen_min, inr_max, resp_rate_mean, mbp_mean, heart_rate_mean,
                    temperature_mean, spo2_mean)
    USING max(clean) GROUP BY stay_id
) m
JOIN stay_first_day USING (stay_id)
