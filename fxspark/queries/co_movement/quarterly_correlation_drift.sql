-- uses: quote_pairs
WITH quarters AS (
    SELECT base_currency, currency1, currency2, year, quarter, count(*) AS overlapping_days,
           if(min(return1) < max(return1) AND min(return2) < max(return2),
              corr(return1, return2), NULL) AS correlation
    FROM quote_pairs
    WHERE currency1 < currency2
    GROUP BY ALL
    HAVING count(*) > 50
)
SELECT *,
       max(correlation) OVER (PARTITION BY base_currency, currency1, currency2
                              ORDER BY 4 * year + quarter
                              RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_correlation
FROM quarters
