-- uses: responses
WITH days AS (
    SELECT payload_id, fetched_at, coalesce(response ->> 'base', 'EUR') AS base_currency,
           unnest(json_keys(response, '$.rates')) AS quote_date,
           unnest(json_extract(response, '$.rates.*')) AS entries
    FROM responses
    WHERE readable
), entries AS (
    SELECT * EXCLUDE (entries),
           unnest(json_keys(entries)) AS target_currency,
           unnest(json_extract_string(entries, '$.*')) AS rate
    FROM days
)
SELECT payload_id, quote_date, base_currency, target_currency,
       CASE WHEN regexp_full_match(rate, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(rate AS DOUBLE) END AS exchange_rate,
       fetched_at AS ingested_at
FROM entries
