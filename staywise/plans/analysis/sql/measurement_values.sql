-- One row per cohort stay and measurement, with its plausible range and its raw and cleaned value.
-- uses: sepsis_cohort, admission_lab_minima
SELECT stay_id, race_group, variable, raw, low::DOUBLE AS low, high::DOUBLE AS high,
       CASE WHEN raw != 0 AND raw BETWEEN low AND high THEN raw
            WHEN variable = 'fibrinogen_min' AND raw > high THEN 400
            ELSE coalesce(normal::DOUBLE, if(raw > high, 0, raw)) END AS clean
FROM (SELECT stay_id, race_group FROM sepsis_cohort)
JOIN icustay_detail USING (stay_id)
JOIN stay_first_day USING (stay_id)
LEFT JOIN admission_lab_minima USING (hadm_id),
LATERAL (VALUES
    ('po2_min', po2_min, 0, 1000, 90), ('pco2_max', pco2_max, 0, 200, 40), ('ph_min', ph_min, 5, 10, 7.35),
    ('lactate_max', lactate_max, 0, 30, 1.05), ('glucose_max', glucose_max, 0, 2000, 95),
    ('sodium_min', sodium_min, 0, 160, 140), ('potassium_max', potassium_max, 0, 9.9, 3.5),
    ('cortisol_min', cortisol_min, 0, 70, 20),
    ('hemoglobin_min', hemoglobin_min, 3, 30,
     CASE WHEN gender IN ('M', 'Male', '0') THEN 13.5 WHEN gender IN ('F', 'Female', '1') THEN 12 END),
    ('fibrinogen_min', fibrinogen_min, 0, 1000, 200), ('inr_max', inr_max, 0, 10, 1.1),
    ('resp_rate_mean', resp_rate_mean, 0, 50, 15), ('mbp_mean', mbp_mean, 0, 200, 85),
    ('heart_rate_mean', heart_rate_mean, 0, 250, 90), ('temperature_mean', temperature_mean, 32, 45, 36.5),
    ('spo2_mean', spo2_mean, 0, 100, 95)
) AS measurements(variable, raw, low, high, normal)
