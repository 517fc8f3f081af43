-- Cortisol and haemoglobin results with the language, as a CSV export returns them.
SELECT labevent_id, hadm_id, itemid, charttime, valuenum,
       nullif(comments, '') AS comments, nullif(language, '') AS language
FROM labevents JOIN admissions USING (hadm_id)
WHERE itemid IN (50909, 50811, 51222)
