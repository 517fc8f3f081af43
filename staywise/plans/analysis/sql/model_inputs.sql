-- The configured treatments and confounders as doubles, with each column's mean in place of its nulls.
-- uses: analysis_table
SELECT stay_id, coalesce(COLUMNS(* EXCLUDE (stay_id)), avg(COLUMNS(* EXCLUDE (stay_id))) OVER (), 0)
FROM (
    SELECT * EXCLUDE (
        race_group, prob_mort, oasis_n, fio2_mean_24h, mech_vent, rrt, pressor, mv_time_perc_of_stay,
        vp_time_perc_of_stay, mv_init_offset_perc, rrt_init_offset_perc, vp_init_offset_perc, mortality_in,
        mortality_90, discharge_hosp, los, odd_hour, blood_yes, insulin_yes, comb_noso, clabsi, cauti, ssi, vap,
        free_days_rrt_28, free_days_mv_28, free_days_vp_28, free_days_hosp_28
    )
    FROM analysis_table
)
