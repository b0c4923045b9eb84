-- uses: returns_matrix
SELECT base_currency, one.target_currency AS currency1, other.target_currency AS currency2,
       if(min(one.daily_return) < max(one.daily_return)
          AND min(other.daily_return) < max(other.daily_return),
          corr(one.daily_return, other.daily_return), NULL) AS correlation
FROM returns_matrix AS one JOIN returns_matrix AS other USING (base_currency, trade_date)
GROUP BY ALL
