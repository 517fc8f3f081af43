-- Stays with dialysis observations, and the start and the span of their haemodialysis.
-- uses: haemodialysis_rows
SELECT stay_id, rrt, rrt_start, date_sub('hour', rrt_start, rrt_end) AS rrt_time_hr
FROM (SELECT stay_id, max(1) FILTER (dialysis_present = 1) AS rrt FROM rrt_events GROUP BY stay_id)
LEFT JOIN (
    SELECT stay_id, min(charttime) AS rrt_start, max(charttime) AS rrt_end FROM haemodialysis_rows GROUP BY stay_id
) USING (stay_id)
