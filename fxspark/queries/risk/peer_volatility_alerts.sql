-- uses: segmented
SELECT base_currency, target_currency, trade_date, segment_name, volatility_30d,
       count(*) OVER peer_group AS peers, median(volatility_30d) OVER peer_group AS peer_median
FROM segmented
WHERE nth > 30
WINDOW peer_group AS (PARTITION BY base_currency, trade_date, segment_name)
QUALIFY peers >= 3 AND peer_median > 0 AND volatility_30d > 2 * peer_median
