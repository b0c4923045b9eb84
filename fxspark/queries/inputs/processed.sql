-- uses: enriched
SELECT * EXCLUDE (nth, next_rate) FROM enriched
