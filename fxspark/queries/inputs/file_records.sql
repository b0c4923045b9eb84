-- uses: snapshots
WITH records AS (
    SELECT file_path, ingested_at, unnest(json_extract(content, '$[*]')) AS record
    FROM snapshots
    WHERE NOT is_corrupt
), fields AS (
    SELECT *, record ->> 'date' AS quote_date, record ->> 'exchange_rate' AS rate FROM records
)
SELECT file_path, ingested_at, record, quote_date,
       record ->> 'base_currency' AS base_currency,
       record ->> 'target_currency' AS target_currency,
       CASE WHEN regexp_full_match(rate, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(rate AS DOUBLE) END AS exchange_rate
FROM fields
