-- uses: rates_overview, top_volatile_currencies, monthly_performance, weekday_effect
-- uses: region_correlation, pair_correlation_strength, market_group_correlation
SELECT 'rates_overview' AS analysis_name, count(*) AS result_rows FROM rates_overview
UNION ALL SELECT 'top_volatile_currencies', count(*) FROM top_volatile_currencies
UNION ALL SELECT 'monthly_performance', count(*) FROM monthly_performance
UNION ALL SELECT 'weekday_effect', count(*) FROM weekday_effect
UNION ALL SELECT 'region_correlation', count(*) FROM region_correlation
UNION ALL SELECT 'pair_correlation_strength', count(*) FROM pair_correlation_strength
UNION ALL SELECT 'market_group_correlation', count(*) FROM market_group_correlation
