-- Each cohort stay's insurance and admission period beside the ordinal codes that models see.
-- uses: sepsis_cohort
SELECT stay_id,
       coalesce(a.insurance, '') AS insurance_label,
       (dense_rank() OVER (ORDER BY coalesce(a.insurance, '')))::INT AS insurance,
       s.anchor_year_group AS year_group_label,
       (dense_rank() OVER (ORDER BY s.anchor_year_group))::INT AS anchor_year_group
FROM icustay_detail s LEFT JOIN admissions a USING (hadm_id)
WHERE stay_id IN (SELECT stay_id FROM sepsis_cohort)
