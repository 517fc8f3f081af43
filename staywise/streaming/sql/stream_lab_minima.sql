-- Each admission's lowest cortisol and haemoglobin, counting every result once.
SELECT hadm_id, if(itemid = 50909, 'cortisol', 'hemoglobin') AS analyte, count(DISTINCT labevent_id) AS n_results,
       min(valuenum) AS value_min, first(charttime ORDER BY valuenum, charttime) AS min_charttime
FROM labevents
WHERE itemid IN (50909, 50811, 51222) AND hadm_id IS NOT NULL AND valuenum IS NOT NULL
GROUP BY ALL
