-- Which cohort stays had each treatment, and which had it within its eligibility period.
-- uses: treatment_arms, sepsis_cohort
SELECT * FROM treatment_arms SEMI JOIN sepsis_cohort USING (stay_id)
