-- Per kind of check and stratum: how often stays are checked, and their longest time unchecked.
-- uses: risk_strata
WITH stays AS (
    SELECT *, date_sub('microsecond', icu_intime, icu_outtime) / 86400e6 AS days,
           unnest(['vitals', 'laboratory', 'blood_gas']) AS kind, unnest([stay_id, hadm_id, subject_id]) AS owner
    FROM icustay_detail WHERE icu_outtime > icu_intime AND stay_id IN (SELECT stay_id FROM risk_strata)
), events AS (
    SELECT 'vitals' AS kind, stay_id AS owner, charttime FROM chartevents WHERE itemid BETWEEN 230101 AND 230105
    UNION SELECT 'laboratory', hadm_id, charttime FROM labevents
    UNION SELECT 'blood_gas', subject_id, charttime FROM blood_gas
), gaps AS (
    SELECT *, date_sub('microsecond', lag(charttime, 1, icu_intime) OVER (PARTITION BY kind, stay_id ORDER BY charttime),
                       charttime) / 3600e6 AS gap
    FROM (
        SELECT kind, stay_id, days, icu_intime, charttime FROM stays JOIN events USING (kind, owner)
        WHERE charttime >= icu_intime AND charttime < icu_outtime
        UNION ALL SELECT kind, stay_id, days, icu_intime, icu_outtime FROM stays
    )
)
SELECT kind, race, prob_mort_start, prob_mort_end, count(*) AS n, count(*) FILTER (checks = 0) AS n_unchecked,
       sum(checks)::BIGINT AS n_checks, sum(checks) / sum(days) AS checks_per_day,
       median(checks / days) AS median_rate, median(longest_gap) AS median_longest_gap
FROM (SELECT kind, stay_id, days, count(*) - 1 AS checks, max(gap) AS longest_gap FROM gaps GROUP BY ALL)
JOIN risk_strata USING (stay_id)
GROUP BY ALL
