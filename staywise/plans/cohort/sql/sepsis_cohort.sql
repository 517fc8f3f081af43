-- The stays that survive all four selection steps.
-- uses: selection_steps, stay_demographics, discharge_outcomes
SELECT stay_id, subject_id, hadm_id, hospstay_seq, icustay_seq, icu_intime, los_icu, race_group, sex_female,
       eng_prof, private_insurance, oasis_prob, mortality_in
FROM icustay_detail
JOIN stay_demographics USING (stay_id)
JOIN discharge_outcomes USING (stay_id)
JOIN stay_first_day USING (stay_id)
WHERE stay_id IN (SELECT stay_id FROM selection_steps WHERE last_step = 4)
