-- How long each treatment lasted and how late it began, in days and as fractions of the stay.
-- uses: stay_exposures
SELECT stay_id,
       mv_time_hr / 24 AS mv_time_d, vp_time_hr / 24 AS vp_time_d, rrt_time_hr / 24 AS rrt_time_d,
       mv_time_d / los_icu AS mv_time_perc_of_stay, vp_time_d / los_icu AS vp_time_perc_of_stay,
       mv_delay / los_icu AS mv_init_offset_perc, mv_delay AS mv_init_offset_d_abs,
       rrt_delay / los_icu AS rrt_init_offset_perc, rrt_delay AS rrt_init_offset_d_abs,
       vp_delay / los_icu AS vp_init_offset_perc, vp_delay AS vp_init_offset_d_abs
FROM (
    SELECT *,
           if(mv_start < icu_intime, 0, date_sub('hour', icu_intime, mv_start)) / 24 AS mv_delay,
           if(rrt_start < icu_intime, 0, date_sub('hour', icu_intime, rrt_start)) / 24 AS rrt_delay,
           if(vp_start < icu_intime, 0, date_sub('hour', icu_intime, vp_start)) / 24 AS vp_delay
    FROM stay_exposures
)
WHERE los_icu > 0
