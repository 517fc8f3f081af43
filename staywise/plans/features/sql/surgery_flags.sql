-- Stays that came under a surgical service by their second day, or that began in a surgical unit.
SELECT * FROM (
    SELECT stay_id,
           (SELECT max(1) FROM service_transfers t
            WHERE t.hadm_id = s.hadm_id AND transfertime < icu_intime + INTERVAL 48 HOUR
              AND (contains(lower(curr_service), 'surg') OR curr_service = 'ORTHO')) AS major_surgery,
           if(contains(first_careunit, 'SICU') AND NOT contains(first_careunit, 'MICU/SICU'), 1, NULL) AS surgical_icu
    FROM icustay_detail s
)
WHERE 1 IN (major_surgery, surgical_icu)
