-- For every stay, whether each treatment was given and whether it began in time.
-- uses: stay_exposures
SELECT stay_id,
       if(invasivevent_hr > 0 OR trach_hr > 0, 1, 0) AS mech_vent,
       if(e.pressor, 1, 0) AS pressor,
       coalesce(e.rrt, 0) AS rrt,
       if(mv_start >= icu_intime + INTERVAL 25 HOUR, 0, mech_vent) AS mv_elig,
       if(vp_start >= icu_intime + INTERVAL 25 HOUR, 0, if(e.pressor, 1, 0)) AS vp_elig,
       if(rrt_start >= icu_intime + INTERVAL 73 HOUR, 0, coalesce(e.rrt, 0)) AS rrt_elig
FROM stay_exposures e
