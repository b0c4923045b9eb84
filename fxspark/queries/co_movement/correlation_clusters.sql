-- uses: correlating_pairs
WITH RECURSIVE reachable(base_currency, target_currency, peer) AS (
    SELECT DISTINCT base_currency, target_currency, target_currency FROM quotes
    UNION
    SELECT reachable.base_currency, target_currency, currency2
    FROM reachable JOIN correlating_pairs AS link
      ON link.base_currency = reachable.base_currency AND currency1 = peer AND pearson > 0.8
)
SELECT base_currency, target_currency, min(peer) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY ALL
