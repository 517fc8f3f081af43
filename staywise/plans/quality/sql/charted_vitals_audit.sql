-- First-day vital signs summarised from the raw chart, beside the supplied means that the study adjusts for.
WITH readings AS (
    SELECT DISTINCT stay_id, itemid, vital, charttime, valuenum,
           valuenum != 0 AND valuenum BETWEEN low AND high AS valid
    FROM chartevents
    JOIN icustay_detail USING (stay_id)
    JOIN (VALUES (230101, 'heart_rate', 0, 250), (230102, 'mbp', 0, 200), (230103, 'resp_rate', 0, 50),
                 (230104, 'spo2', 0, 100), (230105, 'temperature', 32, 45)) AS vitals(itemid, vital, low, high)
        USING (itemid)
    WHERE valuenum IS NOT NULL AND charttime >= icu_intime AND charttime < icu_intime + INTERVAL 24 HOUR
)
SELECT stay_id, vital, count(*) FILTER (valid) AS n_valid, count(*) FILTER (NOT valid) AS n_invalid,
       min(valuenum) FILTER (valid) AS charted_min, avg(valuenum) FILTER (valid) AS charted_mean,
       max(valuenum) FILTER (valid) AS charted_max,
       max([heart_rate_mean, mbp_mean, resp_rate_mean, spo2_mean, temperature_mean][itemid - 230100]) AS supplied_mean
FROM readings LEFT JOIN stay_first_day USING (stay_id)
GROUP BY stay_id, vital
