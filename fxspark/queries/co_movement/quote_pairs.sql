-- uses: enriched
SELECT base_currency, trade_date, one.year, one.quarter,
       one.target_currency AS currency1, other.target_currency AS currency2,
       one.daily_return AS return1, other.daily_return AS return2
FROM enriched AS one JOIN enriched AS other USING (base_currency, trade_date)
WHERE currency1 <> currency2
