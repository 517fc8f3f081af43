-- The cohort's conditions and procedures as 0/1 variables, with a combined hospital infection outcome.
-- uses: sepsis_cohort, comorbidity_table, surgery_flags, transfusion_insulin_flags
SELECT stay_id, (COLUMNS(* EXCLUDE (stay_id)) IS NOT NULL)::INT
FROM (
    SELECT stay_id, c.* EXCLUDE (hadm_id) REPLACE (if(ckd_stages >= 3, 1, NULL) AS ckd_stages),
           coalesce(clabsi, cauti, ssi, vap) AS comb_noso, major_surgery, transfusion_yes AS blood_yes, insulin_yes
    FROM sepsis_cohort
    JOIN comorbidity_table c USING (hadm_id)
    JOIN transfusion_insulin_flags USING (stay_id)
    LEFT JOIN surgery_flags USING (stay_id)
)
