-- uses: regional_pairs
SELECT base_currency, region1, region2,
       if(min(return1) < max(return1) AND min(return2) < max(return2), corr(return1, return2), NULL)
           AS inter_region_correlation,
       count(*) AS overlapping_days
FROM regional_pairs
WHERE 'EUR' NOT IN (currency1, currency2) AND region1 < region2
GROUP BY ALL
