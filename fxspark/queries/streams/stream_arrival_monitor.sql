-- uses: valid_records
WITH arrived AS (
    SELECT ingested_at::DATE AS ingest_date, count(*) AS records FROM raw_rates GROUP BY ALL
), ages AS (
    SELECT ingested_at::DATE AS ingest_date, ingested_at::DATE - trade_date AS age
    FROM valid_records
)
SELECT ingest_date, records, records - count(age) AS invalid_records,
       count(*) FILTER (age = 0) AS same_day_records, count(*) FILTER (age > 7) AS old_records,
       max(age)::INT AS max_age_days
FROM arrived LEFT JOIN ages USING (ingest_date)
GROUP BY ingest_date, records
