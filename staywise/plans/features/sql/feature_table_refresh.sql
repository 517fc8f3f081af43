-- The event-fed features over the complete tables, and whether events were stored since 2022.
-- uses: stay_feature_table
SELECT stay_id, first_code, last_code, is_full_code_admission, is_full_code_discharge, fluids_volume,
       fluids_volume_norm_by_los_icu, transfusion_yes, insulin_yes, cortisol_min, hemoglobin_min,
       (stay_id IN (SELECT stay_id FROM chartevents WHERE storetime >= '2022-01-01')
        OR stay_id IN (SELECT stay_id FROM inputevents WHERE storetime >= '2022-01-01')
        OR hadm_id IN (SELECT hadm_id FROM labevents WHERE storetime >= '2022-01-01')) IS TRUE AS refreshed
FROM stay_feature_table
