-- uses: ingest_run_outcomes
WITH fetches AS (
    SELECT fetched_at::DATE AS run_date, payload_id, records_processed AS records,
           [if(records > 0 AND regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001',
               try_cast(day AS DATE), NULL) FOR day IN [start_date, end_date]] AS declared
    FROM ingest_run_outcomes JOIN rate_payloads USING (payload_id)
), calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM fetches
), days AS (
    SELECT run_date,
           count(payload_id) FILTER (records > 0) AS landed_payloads,
           count(payload_id) FILTER (records = 0) AS empty_payloads,
           count(payload_id) FILTER (records IS NULL) AS failed_payloads,
           coalesce(sum(records), 0)::BIGINT AS records_processed,
           min(declared[1]) AS start_date, max(declared[2]) AS end_date,
           count(payload_id) AS payloads
    FROM calendar LEFT JOIN fetches USING (run_date)
    GROUP BY run_date
)
SELECT run_date,
       CASE WHEN payloads = 0 THEN 'MISSED'
            WHEN landed_payloads = 0 THEN 'FAILED'
            WHEN landed_payloads = payloads THEN 'OK'
            ELSE 'PARTIAL' END AS run_status,
       * EXCLUDE (run_date, payloads),
       max(if(landed_payloads > 0, run_date, NULL)) OVER (ORDER BY run_date) AS last_landed_date
FROM days
