-- Infections and chronic conditions of every ICU admission.
-- uses: infection_flags, chronic_conditions
SELECT *
FROM (SELECT DISTINCT hadm_id FROM icustay_detail)
LEFT JOIN infection_flags USING (hadm_id)
LEFT JOIN chronic_conditions USING (hadm_id)
