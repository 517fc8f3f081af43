-- Every stay's first and last charted code status.
-- uses: code_status_extremes
SELECT stay_id, first_code, last_code FROM icustay_detail LEFT JOIN code_status_extremes USING (stay_id)
