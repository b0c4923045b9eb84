-- uses: enriched
SELECT enriched.*, coalesce(segment_name, 'OTHER') AS segment_name
FROM enriched LEFT JOIN currency_segments ON currency_code = target_currency
