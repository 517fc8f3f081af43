-- Each stay's whole history of code status, as consecutive periods with one value.
WITH entries AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY stay_id ORDER BY charttime, value) AS changed
    FROM (SELECT DISTINCT stay_id, charttime, value FROM chartevents WHERE itemid = 223758 AND value IS NOT NULL)
), numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY stay_id ORDER BY charttime, value)::INT AS period_no FROM entries
)
SELECT stay_id, period_no, value AS code_status, min(charttime) AS valid_from,
       lead(min(charttime)) OVER (PARTITION BY stay_id ORDER BY period_no) AS valid_to, count(*) AS n_entries
FROM numbered
GROUP BY stay_id, period_no, value
