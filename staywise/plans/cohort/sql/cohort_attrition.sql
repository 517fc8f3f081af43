-- The stays that each selection step keeps and removes.
-- uses: selection_steps
SELECT step, label,
       (SELECT count(*) FROM selection_steps WHERE last_step >= step) AS n,
       (SELECT count(*) FROM selection_steps WHERE last_step = step - 1) AS removed
FROM (VALUES (0, 'icu_stays'), (1, 'sepsis'), (2, 'length_of_stay'), (3, 'first_stay'), (4, 'race_known'))
    AS steps(step, label)
