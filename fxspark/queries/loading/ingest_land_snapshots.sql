-- uses: payload_records
SELECT * EXCLUDE (ingested_at),
       substr(quote_date, 1, 4) AS year, substr(quote_date, 6, 2) AS month,
       year(ingested_at)::INT AS run_year, month(ingested_at)::INT AS run_month
FROM payload_records
