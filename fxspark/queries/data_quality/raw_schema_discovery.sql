-- uses: file_fields
SELECT field_name,
       CASE WHEN value_type = 'VARCHAR' THEN 'string'
            WHEN value_type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(value_type)
            ELSE 'number' END AS json_type,
       count(*) AS records, count(DISTINCT file_path) AS files,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM file_fields
GROUP BY ALL
