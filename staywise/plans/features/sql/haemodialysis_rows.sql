-- Dialysis observations of the continuous types and of intermittent haemodialysis.
SELECT * FROM rrt_events WHERE starts_with(dialysis_type, 'C') OR dialysis_type = 'IHD'
