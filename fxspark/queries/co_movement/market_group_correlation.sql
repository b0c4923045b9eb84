-- uses: quote_pairs
WITH markets AS (
    -- Currencies by developed or emerging market group.
    SELECT name, unnest(string_split(codes, ' ')) AS code
    FROM (VALUES ('MAJOR_DEVELOPED', 'USD EUR GBP JPY CHF CAD AUD NZD'),
                 ('SCANDINAVIAN', 'SEK NOK DKK'),
                 ('ASIAN_DEVELOPED', 'SGD HKD KRW'),
                 ('EMERGING_MARKETS', 'CNY INR BRL RUB ZAR MXN TRY'),
                 ('EASTERN_EUROPE', 'PLN HUF CZK RON')) AS lists(name, codes)
)
SELECT base_currency,
       coalesce(one.name, 'OTHER') AS group1, coalesce(other.name, 'OTHER') AS group2,
       if(min(return1) < max(return1) AND min(return2) < max(return2),
          round(corr(return1, return2), 4) + 0.0, NULL) AS inter_group_correlation,
       count(*) AS overlapping_pairs
FROM quote_pairs
LEFT JOIN markets AS one ON one.code = currency1
LEFT JOIN markets AS other ON other.code = currency2
WHERE group1 <= group2
GROUP BY ALL
