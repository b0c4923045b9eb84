-- uses: performance_metrics
SELECT base_currency, currency AS target_currency, avg_daily_return, avg_volatility, sharpe_ratio,
       if(avg_daily_return > median(avg_daily_return) OVER market, 'HIGH', 'LOW') || '_RETURN_'
       || if(avg_volatility > median(avg_volatility) OVER market, 'HIGH', 'LOW') || '_RISK'
           AS quadrant
FROM performance_metrics
WINDOW market AS (PARTITION BY base_currency)
