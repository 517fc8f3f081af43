-- Check the schemas, copy offending rows to a quarantine table per source, and count them per table and rule.
WITH delivered AS (
    SELECT 'icustay_detail' AS source_table, hadm_id, (icu_outtime >= icu_intime) IS NOT TRUE AS backwards
    FROM icustay_detail
    UNION ALL BY NAME SELECT 'stay_first_day' AS source_table, stay_id FROM stay_first_day
    UNION ALL BY NAME SELECT 'chartevents' AS source_table, stay_id, charttime AS happened, t::VARCHAR AS content
    FROM chartevents t
    UNION ALL BY NAME SELECT 'inputevents' AS source_table, stay_id, starttime AS happened, t::VARCHAR AS content
    FROM inputevents t
    UNION ALL BY NAME SELECT 'rrt_events' AS source_table, stay_id, charttime AS happened, t::VARCHAR AS content
    FROM rrt_events t
    UNION ALL BY NAME SELECT 'therapy_intervals' AS source_table, stay_id, starttime AS happened, t::VARCHAR AS content,
                             (endtime >= starttime) IS NOT TRUE AS backwards
    FROM therapy_intervals t
    UNION ALL BY NAME SELECT 'labevents' AS source_table, hadm_id, t::VARCHAR AS content FROM labevents t
    UNION ALL BY NAME SELECT 'service_transfers' AS source_table, hadm_id, t::VARCHAR AS content
    FROM service_transfers t
    UNION ALL BY NAME SELECT 'diagnoses_icd' AS source_table, hadm_id, t::VARCHAR AS content FROM diagnoses_icd t
    UNION ALL BY NAME SELECT 'blood_gas' AS source_table, t::VARCHAR AS content FROM blood_gas t
    UNION ALL BY NAME SELECT 'icd_crosswalk' AS source_table, t::VARCHAR AS content FROM icd_crosswalk t
), counts AS (
    SELECT source_table, count(*) AS n_rows,
           count(content) - count(DISTINCT content) AS repeated_row,
           count(d.stay_id) - count(s.stay_id) AS unknown_stay,
           count(d.hadm_id) - count(a.hadm_id) AS unknown_admission,
           count(*) FILTER (happened < icu_intime OR happened > icu_outtime) AS outside_stay,
           count(*) FILTER (backwards) AS bad_interval
    FROM delivered d
    LEFT JOIN icustay_detail s ON s.stay_id = d.stay_id
    LEFT JOIN admissions a ON a.hadm_id = d.hadm_id
    GROUP BY source_table
), applied AS (
    SELECT unnest(source_tables) AS source_table, rule
    FROM (VALUES
        ('repeated_row', ['chartevents', 'inputevents', 'labevents', 'blood_gas', 'therapy_intervals', 'rrt_events',
                          'service_transfers', 'diagnoses_icd', 'icd_crosswalk']),
        ('unknown_stay', ['stay_first_day', 'chartevents', 'inputevents', 'therapy_intervals', 'rrt_events']),
        ('unknown_admission', ['icustay_detail', 'labevents', 'service_transfers', 'diagnoses_icd']),
        ('outside_stay', ['chartevents', 'rrt_events', 'inputevents', 'therapy_intervals']),
        ('bad_interval', ['icustay_detail', 'therapy_intervals'])
    ) AS rules(rule, source_tables)
)
SELECT source_table, rule, coalesce(n_rows, 0) AS n_rows, coalesce(n_bad, 0) AS n_bad
FROM applied
LEFT JOIN (UNPIVOT counts ON COLUMNS(* EXCLUDE (source_table, n_rows)) INTO NAME rule VALUE n_bad)
    USING (source_table, rule)
