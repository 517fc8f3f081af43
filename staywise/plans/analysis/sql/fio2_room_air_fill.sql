-- An optional rule for missing inspired oxygen: room air where no breathing support was recorded at all.
-- uses: sepsis_cohort, first_day_fio2, ventilation_hours
SELECT stay_id, coalesce(fio2_mean_24h, if(supported, -1, 21)) AS fio2_filled,
       if(fio2_mean_24h IS NOT NULL, 'measured', if(supported, 'unknown', 'room_air')) AS basis
FROM sepsis_cohort
LEFT JOIN first_day_fio2 USING (stay_id)
LEFT JOIN (
    SELECT stay_id,
           coalesce(invasivevent_hr, oxygen_hr, highflow_hr, noninvasivevent_hr, trach_hr) IS NOT NULL AS supported
    FROM ventilation_hours
) USING (stay_id)
