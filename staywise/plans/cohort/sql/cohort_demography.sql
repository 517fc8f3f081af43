-- Race, sex, language and insurance shares after each step, to show whom the selection leaves out.
-- uses: selection_steps, stay_demographics
WITH kept AS (
    SELECT unnest(generate_series(1, last_step))::INT AS step, p.*
    FROM selection_steps JOIN stay_demographics p USING (stay_id)
)
SELECT step, dimension, level, count(*) FILTER (belongs) AS n, n / count(*) AS share
FROM kept, LATERAL (VALUES
    ('race', 'White', race_group = 'White'), ('race', 'Black', race_group = 'Black'),
    ('race', 'Hispanic', race_group = 'Hispanic'), ('race', 'Asian', race_group = 'Asian'),
    ('sex', 'Female', sex_female = 1), ('sex', 'Male', sex_female = 0),
    ('eng_prof', 'Proficient', eng_prof = 1), ('eng_prof', 'Limited Proficiency', eng_prof = 0),
    ('private_insurance', 'Other', private_insurance = 1),
    ('private_insurance', 'Medicare/Medicaid', private_insurance = 0)
) AS levels(dimension, level, belongs)
GROUP BY step, dimension, level
HAVING n > 0 OR dimension != 'race'
