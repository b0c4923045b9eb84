-- uses: payload_records
WITH counts AS (SELECT payload_id, count(*) AS records FROM payload_records GROUP BY ALL)
SELECT payload_id,
       CASE WHEN http_status <> 200 THEN http_status
            WHEN NOT readable THEN 500
            WHEN records IS NULL THEN 400
            ELSE 200 END AS status_code,
       if(readable, coalesce(response ->> 'base', 'EUR'), NULL) AS base_currency,
       if(readable, response ->> 'start_date', NULL) AS start_date,
       if(readable, response ->> 'end_date', NULL) AS end_date,
       if(readable, coalesce(len(json_keys(response, '$.rates')), 0), NULL) AS total_days,
       if(readable, coalesce(records, 0), NULL) AS records_processed
FROM responses LEFT JOIN counts USING (payload_id)
