-- uses: enriched
WITH sides AS (
    SELECT base_currency, target_currency, tested,
           if(day_of_week = tested, daily_return, NULL) AS own,
           if(day_of_week <> tested, daily_return, NULL) AS other
    FROM enriched
    JOIN (SELECT DISTINCT base_currency, target_currency, day_of_week AS tested FROM enriched)
        USING (base_currency, target_currency)
)
SELECT base_currency, target_currency, tested AS day_of_week, count(own) AS quotes,
       avg(own) AS avg_return, avg(other) AS other_avg_return,
       if(min(own) < max(own) OR min(other) < max(other),
          (avg(own) - avg(other))
          / sqrt(var_samp(own) / count(own) + var_samp(other) / count(other)),
          NULL) AS t_statistic
FROM sides
GROUP BY ALL
