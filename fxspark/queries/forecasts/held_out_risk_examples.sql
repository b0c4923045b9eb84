-- uses: monthly_performance
WITH levels AS (
    SELECT *,
           ['HIGH', 'MEDIUM', 'LOW'][ntile(3) OVER (
               PARTITION BY base_currency, year, month
               ORDER BY avg_volatility DESC, target_currency)] AS level
    FROM monthly_performance
)
SELECT base_currency, target_currency, own.year, own.month,
       earlier.level AS previous_level, own.level AS actual_level
FROM levels AS own JOIN levels AS earlier USING (base_currency, target_currency)
WHERE 12 * own.year + own.month = 12 * earlier.year + earlier.month + 1 AND own.year >= 2024
