-- Fluids of each stay that had any: in total, per day, and with an implausible daily rate capped.
-- uses: fluid_rows
SELECT stay_id, sum(amount) AS fluids_volume,
       fluids_volume / los_icu AS fluids_volume_norm_by_los_icu,
       least(fluids_volume / los_icu, 4000) * los_icu AS fluids_volume_capped
FROM fluid_rows JOIN icustay_detail USING (stay_id)
WHERE los_icu > 0
GROUP BY stay_id, los_icu
