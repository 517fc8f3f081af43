-- Each stay's hours on five kinds of breathing support, and the start of mechanical ventilation.
SELECT stay_id,
       sum(whole_hours) FILTER (ventilation_status = 'InvasiveVent')::BIGINT AS invasivevent_hr,
       sum(whole_hours) FILTER (ventilation_status = 'Oxygen')::BIGINT AS oxygen_hr,
       sum(whole_hours) FILTER (ventilation_status = 'HighFlow')::BIGINT AS highflow_hr,
       sum(whole_hours) FILTER (ventilation_status = 'NonInvasiveVent')::BIGINT AS noninvasivevent_hr,
       sum(whole_hours) FILTER (ventilation_status = 'Trach')::BIGINT AS trach_hr,
       sum(whole_hours) FILTER (ventilation_status IN ('InvasiveVent', 'Trach'))::BIGINT AS mv_time_hr,
       min(starttime) FILTER (ventilation_status IN ('InvasiveVent', 'Trach')) AS mv_start
FROM (SELECT *, date_sub('hour', starttime, endtime) AS whole_hours FROM therapy_intervals)
WHERE therapy = 'ventilation'
GROUP BY stay_id
