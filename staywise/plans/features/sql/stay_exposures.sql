-- Every stay with the hours and starts of its three treatments.
-- uses: ventilation_hours, vasopressor_exposure, dialysis_exposure
SELECT *
FROM (SELECT stay_id, icu_intime, los_icu FROM icustay_detail)
LEFT JOIN ventilation_hours USING (stay_id)
LEFT JOIN vasopressor_exposure USING (stay_id)
LEFT JOIN dialysis_exposure USING (stay_id)
