-- Starts and hours from only the records at least an hour inside the stay, with a count of those left out.
-- uses: mechanical_ventilation_rows, haemodialysis_rows
WITH records AS (
    SELECT stay_id, 'mv' AS treatment, starttime, endtime FROM mechanical_ventilation_rows
    UNION ALL SELECT stay_id, 'vp', starttime, endtime FROM therapy_intervals WHERE therapy = 'equivalent_dose'
    UNION ALL SELECT stay_id, 'rrt', charttime, charttime FROM haemodialysis_rows
), placed AS (
    SELECT *,
           (date_sub('hour', icu_intime, starttime) > 0 AND date_sub('hour', endtime, icu_outtime) > 0) IS TRUE AS inside
    FROM records JOIN icustay_detail USING (stay_id)
)
SELECT stay_id, treatment, count(*) FILTER (inside) AS n_inside, count(*) FILTER (NOT inside) AS n_outside,
       min(starttime) FILTER (inside) AS first_start,
       if(treatment = 'rrt', date_sub('hour', first_start, max(endtime) FILTER (inside)),
          sum(date_sub('hour', starttime, endtime)) FILTER (inside))::BIGINT AS treated_hours
FROM placed
GROUP BY stay_id, treatment
