-- Continuous episodes of mechanical ventilation: the true time on the ventilator and the breaks in between.
-- uses: mechanical_ventilation_rows
WITH spans AS (
    SELECT DISTINCT * FROM mechanical_ventilation_rows WHERE endtime > starttime
), openings AS (
    SELECT DISTINCT stay_id, starttime AS episode_start FROM spans s
    WHERE NOT EXISTS (
        SELECT 1 FROM spans e WHERE e.stay_id = s.stay_id AND e.starttime < s.starttime AND e.endtime >= s.starttime
    )
), episodes AS (
    SELECT s.stay_id, episode_start, max(endtime) AS episode_end, count(*) AS n_intervals
    FROM spans s ASOF JOIN openings o ON s.stay_id = o.stay_id AND s.starttime >= o.episode_start
    GROUP BY ALL
)
SELECT stay_id, (row_number() OVER in_order)::INT AS episode_no, episode_start, episode_end, n_intervals,
       date_sub('microsecond', episode_start, episode_end) / 3600e6 AS episode_hours,
       date_sub('microsecond', lag(episode_end) OVER in_order, episode_start) / 3600e6 AS gap_hours
FROM episodes
WINDOW in_order AS (PARTITION BY stay_id ORDER BY episode_start)
