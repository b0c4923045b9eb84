-- uses: volatility_ranking
SELECT base_currency, target_currency, avg_volatility, volatility_rank,
       ['HIGH', 'MEDIUM', 'LOW'][ntile(3) OVER ranking] AS risk_level
FROM volatility_ranking
WINDOW ranking AS (PARTITION BY base_currency ORDER BY volatility_rank)
