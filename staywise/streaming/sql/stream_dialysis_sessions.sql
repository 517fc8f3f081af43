-- Haemodialysis observations grouped into sessions by breaks of over 12 hours.
-- uses: haemodialysis_rows
WITH instants AS (
    SELECT stay_id, charttime, count(*) AS copies,
           charttime > lag(charttime) OVER (PARTITION BY stay_id ORDER BY charttime) + INTERVAL 12 HOUR AS after_break
    FROM haemodialysis_rows
    GROUP BY stay_id, charttime
)
SELECT stay_id, min(charttime) AS session_start, max(charttime) AS session_end, sum(copies)::BIGINT AS n_rows
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY stay_id ORDER BY charttime) AS breaks FROM instants)
GROUP BY stay_id, breaks
