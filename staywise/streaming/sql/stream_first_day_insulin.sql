-- Each stay's insulin doses up to the end of its first day.
-- uses: early_insulin_doses
SELECT stay_id, count(*) AS n_doses, min(starttime) AS first_dose, sum(amount) AS total_amount
FROM early_insulin_doses
GROUP BY stay_id
