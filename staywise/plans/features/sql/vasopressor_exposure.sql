-- Stays with a vasopressor or a dose period, with the hours and the start of dosing.
SELECT stay_id,
       bool_or(true) FILTER (therapy != 'equivalent_dose') AS pressor,
       sum(date_sub('hour', starttime, endtime)) FILTER (therapy = 'equivalent_dose')::BIGINT AS vp_time_hr,
       min(starttime) FILTER (therapy = 'equivalent_dose') AS vp_start
FROM therapy_intervals
WHERE therapy IN ('epinephrine', 'norepinephrine', 'phenylephrine', 'vasopressin', 'equivalent_dose')
GROUP BY stay_id
