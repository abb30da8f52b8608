SELECT series_id, price_date, ${daily_measures} FROM hourly_prices GROUP BY series_id, price_date
