-- Daily summaries of the distinct vital sign readings that were stored within a day.
SELECT stay_id, itemid, charttime::DATE AS chart_date, count(*) AS n_readings,
       min(valuenum) AS value_min, avg(valuenum) AS value_mean, max(valuenum) AS value_max
FROM (
    SELECT DISTINCT stay_id, itemid, charttime, valuenum FROM chartevents
    WHERE itemid BETWEEN 230101 AND 230105 AND valuenum IS NOT NULL
      AND (storetime > charttime + INTERVAL 24 HOUR) IS NOT TRUE
)
GROUP BY ALL
