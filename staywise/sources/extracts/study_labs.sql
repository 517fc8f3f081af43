-- Cortisol and haemoglobin results of known admissions, with the patient's language.
-- hospital_catalog and study_catalog are placeholders for the user's own catalogs.
-- One admission can hold a large share of all results. The salt deals them over all partitions, and the language
-- is copied to just those salts that the admission has.
WITH results AS (
    SELECT *, pmod(xxhash64(labevent_id), 4096) AS salt
    FROM hospital_catalog.labevents
    WHERE itemid IN (50909, 50811, 51222)
), languages AS (
    SELECT hadm_id, salt, language
    FROM (SELECT DISTINCT hadm_id, salt FROM results)
    JOIN study_catalog.admissions USING (hadm_id)
)
SELECT labevent_id, hadm_id, itemid, charttime, valuenum, comments, language
FROM results
JOIN languages USING (hadm_id, salt)
