-- Infusion records with a positive amount and the item code of an intravenous fluid.
SELECT * FROM inputevents
WHERE amount > 0
  AND itemid IN (220952, 225158, 220954, 220955, 220958, 220960, 220961, 220962, 221212, 221213, 220861, 220863)
