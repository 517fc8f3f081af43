-- Code status, blood pressure and oxygen saturation as last charted before each treatment began.
-- uses: ventilation_hours, vasopressor_exposure, dialysis_exposure
SELECT s.stay_id, treatment, start_time,
       last(value ORDER BY charttime, value) FILTER (itemid = 223758 AND value IS NOT NULL) AS code_status,
       last(valuenum ORDER BY charttime, valuenum) FILTER (itemid = 230102 AND valuenum IS NOT NULL) AS mbp,
       last(valuenum ORDER BY charttime, valuenum) FILTER (itemid = 230104 AND valuenum IS NOT NULL) AS spo2
FROM (
    SELECT stay_id, 'mv' AS treatment, mv_start AS start_time FROM ventilation_hours
    UNION ALL SELECT stay_id, 'vp', vp_start FROM vasopressor_exposure
    UNION ALL SELECT stay_id, 'rrt', rrt_start FROM dialysis_exposure
) s
LEFT JOIN chartevents c ON c.stay_id = s.stay_id AND charttime < start_time
WHERE start_time IS NOT NULL
GROUP BY ALL
