-- Describe the analysis cohort by 32 variables, for White and non-White patients and overall.
-- uses: analysis_table, severity_groups
WITH stays AS (
    SELECT * REPLACE (if(los < 0, 0, los) AS los),
           unnest(['Overall', if(ethnicity_white = 1, 'White', 'Non-White')]) AS stratum
    FROM analysis_table JOIN severity_groups USING (stay_id)
), categories AS (
    SELECT stratum, coalesce(COLUMNS([
        'race_group', 'gender', 'age_cat', 'adm_elective', 'charlson_cat', 'hypertension_present',
        'heart_failure_present', 'copd_present', 'asthma_present', 'ckd_stages', 'mv_elig', 'rrt_elig', 'vp_elig',
        'blood_yes', 'mortality_in', 'discharge_hosp', 'clabsi', 'cauti', 'ssi', 'vap', 'comb_noso'
    ])::VARCHAR, 'Missing')
    FROM stays
), numbers AS (
    SELECT stratum, admission_age, oasis_n, sofa, charlson_cont, COLUMNS('free_days'), los,
           if(mortality_in = 0, los, NULL) AS los_s, if(mortality_in = 1, los, NULL) AS los_d
    FROM stays
)
SELECT stratum, variable, level, count(*) AS n, 100 * n / sum(count(*)) OVER (PARTITION BY stratum, variable) AS pct
FROM categories UNPIVOT (level FOR variable IN (COLUMNS(* EXCLUDE (stratum))))
GROUP BY stratum, variable, level
UNION ALL BY NAME
SELECT stratum, variable, 'all' AS level, count(x) AS n, 100 * n / count(*) AS pct, count(*) - n AS n_missing,
       avg(x) AS mean, stddev_samp(x) AS sd,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
FROM numbers UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (stratum))))
GROUP BY stratum, variable
