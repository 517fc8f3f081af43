-- Doses with the item code of an insulin, given by the end of the first ICU day.
SELECT stay_id, starttime, amount
FROM inputevents JOIN icustay_detail USING (stay_id)
WHERE amount > 0 AND (itemid BETWEEN 223257 AND 223262 OR itemid IN (229299, 229619))
  AND starttime < icu_intime + INTERVAL 25 HOUR AND starttime < icu_outtime + INTERVAL 1 HOUR
