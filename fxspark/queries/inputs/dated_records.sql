SELECT *,
       CASE WHEN regexp_full_match(quote_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND quote_date > '0001'
            THEN try_cast(quote_date AS DATE) END AS trade_date
FROM raw_rates
