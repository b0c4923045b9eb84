-- uses: enriched
SELECT *, lag(above) OVER (PARTITION BY base_currency, target_currency ORDER BY nth) AS was_above
FROM (SELECT *, moving_avg_7d - moving_avg_30d > 1e-9 * moving_avg_30d AS above FROM enriched)
WHERE nth >= 30
