-- uses: correlating_pairs
SELECT base_currency, currency1 AS target_currency,
       (row_number() OVER (PARTITION BY base_currency, currency1
                           ORDER BY round(pearson, 4), currency2))::INT AS partner_rank,
       currency2 AS partner_currency, round(pearson, 4) + 0.0 AS correlation, overlapping_days
FROM correlating_pairs
QUALIFY partner_rank <= 3
