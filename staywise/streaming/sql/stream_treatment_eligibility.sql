-- The treatment arms of every stay that has a therapy or dialysis record.
-- uses: treatment_arms
SELECT * FROM treatment_arms
WHERE stay_id IN (SELECT stay_id FROM therapy_intervals UNION SELECT stay_id FROM rrt_events)
