-- One row of features per stay of positive length.
-- uses: stay_demographics, discharge_outcomes, stay_exposures, treatment_timing, fluid_volumes, first_day_fio2
-- uses: transfusion_insulin_flags, admission_lab_minima, surgery_flags, code_status_table, comorbidity_table
SELECT s.*, d.* EXCLUDE (stay_id), p.* EXCLUDE (stay_id, ethnicity_white),
       language, insurance, charlson_comorbidity_index, discharge_location,
       dod_icuout_offset, mortality_in, mortality_90,
       rrt, pressor, invasivevent_hr, oxygen_hr, highflow_hr, noninvasivevent_hr, trach_hr, t.* EXCLUDE (stay_id),
       fluids_volume, fluids_volume_norm_by_los_icu, transfusion_yes, insulin_yes,
       fio2_mean_24h, cortisol_min, hemoglobin_min, major_surgery, first_code, last_code,
       if(first_code != 'Full code', 0, 1) AS is_full_code_admission,
       if(last_code != 'Full code', 0, 1) AS is_full_code_discharge,
       c.* EXCLUDE (hadm_id)
FROM icustay_detail s
JOIN stay_demographics p USING (stay_id)
JOIN discharge_outcomes USING (stay_id)
JOIN stay_exposures USING (stay_id)
JOIN treatment_timing t USING (stay_id)
JOIN transfusion_insulin_flags USING (stay_id)
JOIN code_status_table USING (stay_id)
JOIN comorbidity_table c USING (hadm_id)
LEFT JOIN stay_first_day d USING (stay_id)
LEFT JOIN fluid_volumes USING (stay_id)
LEFT JOIN first_day_fio2 USING (stay_id)
LEFT JOIN surgery_flags USING (stay_id)
LEFT JOIN admissions USING (hadm_id)
LEFT JOIN admission_lab_minima USING (hadm_id)
