WITH parsed AS (
    SELECT file_path, ingested_at,
           CASE WHEN json_valid(file_text) THEN file_text::JSON END AS content
    FROM raw_files
)
SELECT *,
       NOT coalesce(json_type(content) = 'ARRAY'
                    AND list_has_all(['OBJECT'], json_type(content, '$[*]')), false) AS is_corrupt
FROM parsed
