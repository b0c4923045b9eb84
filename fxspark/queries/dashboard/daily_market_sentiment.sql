-- uses: enriched
SELECT *, rising / active_currencies AS sentiment,
       (sum(rising - falling) OVER (PARTITION BY base_currency ORDER BY trade_date))::BIGINT
           AS advance_decline_line
FROM (SELECT base_currency, trade_date, count(*) AS active_currencies,
             count(*) FILTER (daily_return > 0) AS rising,
             count(*) FILTER (daily_return < 0) AS falling
      FROM enriched GROUP BY ALL)
