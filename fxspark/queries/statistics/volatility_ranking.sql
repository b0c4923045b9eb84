-- uses: summary_stats
SELECT base_currency, target_currency,
       volatility_30d_mean AS avg_volatility, volatility_30d_max AS max_volatility,
       volatility_30d_std AS volatility_std, volatility_30d_count,
       daily_return_std AS return_volatility, daily_return_mean, daily_return_min, daily_return_max,
       (row_number() OVER ranking)::INT AS volatility_rank
FROM summary_stats
WINDOW ranking AS (PARTITION BY base_currency
                   ORDER BY round(volatility_30d_mean, 6) DESC, target_currency)
