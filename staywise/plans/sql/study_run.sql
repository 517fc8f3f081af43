-- The manifest of a study that was stopped after its fifth stage and then finished.
-- uses: icd10_code_table, code_status_table, comorbidity_table, stay_feature_table, sepsis_cohort, analysis_table
-- uses: table_one, positivity_table, sanity_table
SELECT *, if(stage_no <= 5, 1, 2) AS finished_in_run
FROM (
    SELECT 'icd10_code_table' AS stage, 1 AS stage_no, count(*) AS row_count FROM icd10_code_table
    UNION ALL SELECT 'code_status_table', 2, count(*) FROM code_status_table
    UNION ALL SELECT 'comorbidity_table', 3, count(*) FROM comorbidity_table
    UNION ALL SELECT 'stay_feature_table', 4, count(*) FROM stay_feature_table
    UNION ALL SELECT 'sepsis_cohort', 5, count(*) FROM sepsis_cohort
    UNION ALL SELECT 'analysis_table', 6, count(*) FROM analysis_table
    UNION ALL SELECT 'binary_effect_grid', 7, 90
    UNION ALL SELECT 'continuous_effect_grid', 8, 120
    UNION ALL SELECT 'table_one', 9, count(*) FROM table_one
    UNION ALL SELECT 'positivity_table', 10, count(*) FROM positivity_table
    UNION ALL SELECT 'sanity_table', 11, count(*) FROM sanity_table
)
