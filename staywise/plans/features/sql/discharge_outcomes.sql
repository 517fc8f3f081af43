-- Hospital and 90-day mortality, hospice discharge, days in hospital and the odd-hour control of every stay.
SELECT stay_id,
       if(discharge_location IN ('DIED', 'HOSPICE'), 1, 0) AS mortality_in,
       if(discharge_location = 'HOSPICE', 1, 0) AS discharge_hosp,
       abs(date_sub('day', icu_outtime, dod::TIMESTAMP)) AS dod_icuout_offset,
       if(mortality_in = 1 OR dod_icuout_offset <= 90, 1, 0) AS mortality_90,
       date_sub('microsecond', admittime, dischtime) / 86400e6 AS los,
       (hour(dischtime) % 2)::INT AS odd_hour
FROM icustay_detail LEFT JOIN admissions USING (hadm_id)
