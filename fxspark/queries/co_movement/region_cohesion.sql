-- uses: regional_pairs
SELECT base_currency, region1 AS region,
       if(min(return1) < max(return1), corr(return1, return2), NULL) AS internal_correlation,
       count(*) FILTER (currency1 < currency2) AS quote_pairs
FROM regional_pairs
WHERE region1 = region2
GROUP BY ALL
