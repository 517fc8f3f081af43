-- The first and last entry of the code status item in each stay's chart.
SELECT stay_id,
       first(value ORDER BY charttime, value NULLS FIRST) AS first_code, min(charttime) AS first_time,
       last(value ORDER BY charttime, value NULLS FIRST) AS last_code, max(charttime) AS last_time,
       count(*) AS n_rows
FROM chartevents
WHERE itemid = 223758
GROUP BY stay_id
