-- Mean inspired oxygen in the first 24 hours of the admission, for stays with a blood gas in that time.
SELECT stay_id, count(reading) AS n_readings, avg(reading) AS fio2_mean_24h
FROM icustay_detail
JOIN (SELECT *, coalesce(fio2, fio2_chartevents) AS reading FROM blood_gas) USING (subject_id)
WHERE date_sub('minute', admittime, charttime) BETWEEN 0 AND 1440
GROUP BY stay_id
