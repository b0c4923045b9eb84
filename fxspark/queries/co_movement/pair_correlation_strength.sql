-- uses: correlating_pairs
WITH labels(name, threshold) AS (
    -- Each label with the value that a correlation must exceed to earn it.
    VALUES ('VERY_STRONG_POSITIVE', 0.8), ('STRONG_POSITIVE', 0.6), ('MODERATE_POSITIVE', 0.4),
           ('WEAK_POSITIVE', 0.2), ('WEAK_NEGATIVE', -0.4), ('MODERATE_NEGATIVE', -0.6),
           ('STRONG_NEGATIVE', -0.8), ('VERY_STRONG_NEGATIVE', -2.0)
)
SELECT base_currency, currency1, currency2, round(pearson, 4) AS correlation, overlapping_days,
       arg_max(name, threshold) AS correlation_strength
FROM correlating_pairs JOIN labels ON pearson > threshold
WHERE currency1 < currency2 AND abs(pearson) > 0.3
GROUP BY ALL
