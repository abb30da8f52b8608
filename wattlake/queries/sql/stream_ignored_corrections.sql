SELECT series_id, price_date, price_hour, offer.price AS new_price, batch_id, count(*) AS stored_rows,
       min(stored.price) AS stored_min_price
FROM (${current_offers}) offer JOIN price_history stored USING (series_id, price_date, price_hour)
GROUP BY ALL HAVING count(*) FILTER (stored.price = offer.price) = 0
