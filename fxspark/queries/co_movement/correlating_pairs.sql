-- uses: quote_pairs
SELECT base_currency, currency1, currency2,
       corr(return1, return2) AS pearson, count(*) AS overlapping_days
FROM quote_pairs
GROUP BY ALL
HAVING count(*) > 50 AND min(return1) < max(return1) AND min(return2) < max(return2)
