-- The cleaned variables of every cohort stay that has a predicted risk.
-- uses: stay_feature_table, clean_measurements, condition_dummies, cohort_category_codes, treatment_eligibility
-- uses: free_days_outcomes, stay_demographics, discharge_outcomes, fluid_volumes
SELECT m.*, c.* EXCLUDE (stay_id), e.* EXCLUDE (stay_id), d.* EXCLUDE (stay_id), k.insurance, k.anchor_year_group,
       admission_age, f.sex_female AS gender, ethnicity_white, f.race_group, f.adm_elective,
       is_full_code_admission, is_full_code_discharge,
       oasis_prob AS prob_mort, oasis AS oasis_n, charlson_comorbidity_index AS charlson_cont,
       coalesce(fio2_mean_24h, -1) AS fio2_mean_24h, coalesce(fluids_volume_capped, 0) AS fluids_volume,
       coalesce(COLUMNS('_perc'), 0), o.* EXCLUDE (stay_id, dod_icuout_offset)
FROM clean_measurements m
JOIN condition_dummies c USING (stay_id)
JOIN treatment_eligibility e USING (stay_id)
JOIN free_days_outcomes d USING (stay_id)
JOIN cohort_category_codes k USING (stay_id)
JOIN stay_feature_table f USING (stay_id)
JOIN stay_demographics USING (stay_id)
JOIN discharge_outcomes o USING (stay_id)
LEFT JOIN fluid_volumes USING (stay_id)
WHERE oasis_prob IS NOT NULL
