-- Ranges of predicted mortality: four separate ones and the whole scale.
SELECT low::DOUBLE AS prob_mort_start, high::DOUBLE AS prob_mort_end
FROM (VALUES (0, 0.06), (0.06, 0.11), (0.11, 0.21), (0.21, 1), (0, 1)) AS ranges(low, high)
