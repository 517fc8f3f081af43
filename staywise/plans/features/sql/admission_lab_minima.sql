-- The lowest cortisol and haemoglobin result of each admission.
SELECT hadm_id,
       min(valuenum) FILTER (itemid = 50909) AS cortisol_min,
       min(valuenum) FILTER (itemid != 50909) AS hemoglobin_min
FROM labevents
WHERE hadm_id IS NOT NULL AND itemid IN (50909, 50811, 51222)
GROUP BY hadm_id
