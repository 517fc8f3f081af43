-- Each cohort stay's treatments, fluids and last charted state on every ICU day.
-- uses: sepsis_cohort, mechanical_ventilation_rows, haemodialysis_rows, fluid_rows
WITH days AS (
    SELECT stay_id, icu_day::INT AS icu_day, icu_intime + INTERVAL (icu_day - 1) DAY AS day_start,
           icu_intime + INTERVAL (icu_day) DAY AS day_end
    FROM (SELECT *, unnest(generate_series(1, ceil(los_icu)::INT)) AS icu_day FROM sepsis_cohort)
), spans AS (
    SELECT stay_id, 'mv' AS treatment, starttime, endtime FROM mechanical_ventilation_rows
    UNION SELECT stay_id, 'vp', starttime, endtime FROM therapy_intervals WHERE therapy = 'equivalent_dose'
), pieces AS (
    SELECT stay_id, cut AS begins, lead(cut) OVER (PARTITION BY stay_id ORDER BY cut) AS ends
    FROM (SELECT stay_id, unnest([starttime, endtime]) AS cut FROM spans
          UNION SELECT stay_id, unnest([day_start, day_end]) FROM days)
), covered AS (
    SELECT DISTINCT stay_id, treatment, begins, date_sub('microsecond', begins, ends) / 3600e6 AS hours
    FROM pieces JOIN spans USING (stay_id)
    WHERE starttime <= begins AND ends <= endtime
)
SELECT d.* EXCLUDE (day_end), treated.*, dialysed.*, infused.*, charted.*
FROM days d,
LATERAL (
    SELECT coalesce(sum(hours) FILTER (treatment = 'mv'), 0) AS mv_hours,
           coalesce(sum(hours) FILTER (treatment = 'vp'), 0) AS vp_hours
    FROM covered WHERE stay_id = d.stay_id AND begins >= day_start AND begins < day_end
) treated,
LATERAL (
    SELECT (count(*) > 0)::INT AS haemodialysis
    FROM haemodialysis_rows WHERE stay_id = d.stay_id AND charttime >= day_start AND charttime < day_end
) dialysed,
LATERAL (
    SELECT coalesce(sum(amount), 0) AS fluids_volume
    FROM fluid_rows WHERE stay_id = d.stay_id AND starttime >= day_start AND starttime < day_end
) infused,
LATERAL (
    SELECT last(value ORDER BY charttime, value) FILTER (itemid = 223758 AND value IS NOT NULL) AS code_status,
           last(valuenum ORDER BY charttime, valuenum) FILTER (itemid = 230102 AND valuenum IS NOT NULL) AS mbp,
           last(valuenum ORDER BY charttime, valuenum) FILTER (itemid = 230104 AND valuenum IS NOT NULL) AS spo2
    FROM chartevents WHERE stay_id = d.stay_id AND charttime < day_end
) charted
