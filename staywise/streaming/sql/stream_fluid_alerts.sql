-- ICU days with more than 4000 ml of fluids.
-- uses: fluid_rows
SELECT stay_id, (1 + date_sub('day', icu_intime, starttime))::INT AS icu_day,
       round(sum(amount), 3) AS fluids_volume, count(*) AS n_rows
FROM fluid_rows JOIN icustay_detail USING (stay_id)
WHERE starttime >= icu_intime
GROUP BY stay_id, icu_day
HAVING fluids_volume > 4000
