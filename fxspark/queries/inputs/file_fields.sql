-- uses: file_records
SELECT file_path, ingested_at,
       unnest(json_keys(record)) AS field_name,
       unnest(json_type(record, '$.*')) AS value_type
FROM file_records
