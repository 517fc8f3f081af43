-- By race, how often each measurement is missing or impossible, and how far imputation moves its mean.
-- uses: measurement_values
SELECT race_group, variable, count(*) AS n, n - count(raw) AS n_null, count(*) FILTER (raw = 0) AS n_zero,
       count(*) FILTER (raw != 0 AND raw < low) AS n_low, count(*) FILTER (raw > high) AS n_high,
       count(*) FILTER (raw != 0 AND raw BETWEEN low AND high) AS n_valid,
       avg(raw) FILTER (raw != 0 AND raw BETWEEN low AND high) AS mean_valid, avg(clean) AS mean_clean
FROM measurement_values
GROUP BY race_group, variable
