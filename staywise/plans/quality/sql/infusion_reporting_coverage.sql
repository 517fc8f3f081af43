-- The share of stays with any infusion record per care unit and year; a low share means missing data.
SELECT first_careunit, year(icu_intime)::INT AS admit_year, count(DISTINCT s.stay_id) AS n_stays,
       count(DISTINCT i.stay_id) AS n_reporting, count(i.stay_id) AS n_infusions, n_reporting / n_stays AS coverage
FROM icustay_detail s LEFT JOIN (SELECT stay_id FROM inputevents WHERE amount > 0) i ON i.stay_id = s.stay_id
GROUP BY first_careunit, admit_year
