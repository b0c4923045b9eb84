-- uses: signals
SELECT base_currency, target_currency, count(*) AS total_steps,
       count(*) FILTER (above) AS held_steps,
       count(*) FILTER (above AND was_above IS NOT TRUE) AS entries,
       product(if(above, next_rate / exchange_rate, 1)) AS strategy_growth,
       product(next_rate / exchange_rate) AS hold_growth
FROM signals
WHERE next_rate IS NOT NULL
GROUP BY ALL
