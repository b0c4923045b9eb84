-- uses: quote_pairs
WITH regions AS (
    -- Currencies by geographic region.
    SELECT name, unnest(string_split(codes, ' ')) AS code
    FROM (VALUES ('NORTH_AMERICA', 'USD CAD MXN'),
                 ('EUROPE', 'EUR GBP CHF SEK NOK'),
                 ('ASIA_PACIFIC', 'JPY CNY KRW SGD'),
                 ('OCEANIA', 'AUD NZD'),
                 ('LATIN_AMERICA', 'BRL ARS CLP')) AS lists(name, codes)
)
SELECT quote_pairs.*,
       coalesce(one.name, 'OTHER') AS region1, coalesce(other.name, 'OTHER') AS region2
FROM quote_pairs
LEFT JOIN regions AS one ON one.code = currency1
LEFT JOIN regions AS other ON other.code = currency2
