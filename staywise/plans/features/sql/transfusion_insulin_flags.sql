-- Marks every stay that had a transfusion, and every stay with insulin by the end of its first day.
-- uses: early_insulin_doses
SELECT stay_id,
       if(stay_id IN (SELECT stay_id FROM inputevents
                      WHERE amount > 0 AND itemid IN (226368, 227070, 220996, 221013, 226370)), 1, NULL)
           AS transfusion_yes,
       if(stay_id IN (SELECT stay_id FROM early_insulin_doses), 1, NULL) AS insulin_yes
FROM icustay_detail
