-- uses: enriched
SELECT base_currency, target_currency, trade_date, year, month, quarter, month_name, day_of_week,
       bool_or(run_year <> year OR run_month <> month) AS in_other_folder
FROM enriched JOIN valid_records USING (base_currency, target_currency, trade_date)
WHERE trade_date BETWEEN DATE '2022-12-30' AND DATE '2023-01-05'
GROUP BY ALL
