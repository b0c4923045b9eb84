WITH parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS response
    FROM rate_payloads
)
SELECT *,
       coalesce(json_type(response) = 'OBJECT'
                AND coalesce(json_type(response, '$.rates'), 'OBJECT') = 'OBJECT'
                AND list_has_all(['OBJECT'], json_type(response, '$.rates.*')), false) AS readable
FROM parsed
