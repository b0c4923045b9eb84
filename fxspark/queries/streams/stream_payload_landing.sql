-- uses: ingest_run_outcomes
SELECT year(fetched_at)::INT AS run_year, month(fetched_at)::INT AS run_month,
       count(*) AS payloads, count(*) FILTER (NOT readable) AS failed_payloads,
       count(*) FILTER (records_processed = 0) AS empty_payloads,
       coalesce(sum(records_processed), 0)::BIGINT AS landed_records
FROM responses JOIN ingest_run_outcomes USING (payload_id)
GROUP BY ALL
