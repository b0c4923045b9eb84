-- uses: returns_matrix
SELECT base_currency, one.target_currency AS currency1, other.target_currency AS currency2,
       covar_samp(one.daily_return, other.daily_return) AS covariance
FROM returns_matrix AS one JOIN returns_matrix AS other USING (base_currency, trade_date)
GROUP BY ALL
