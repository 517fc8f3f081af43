-- Each stay's first and current code status once the whole chart has arrived.
-- uses: code_status_extremes
SELECT * FROM code_status_extremes
