SELECT series_id, price_date,
       CASE WHEN stored.avg_price IS NULL THEN 'missing'
           WHEN fresh.avg_price IS NULL THEN 'orphan' ELSE 'stale' END AS finding,
       stored.avg_price AS stored_avg_price, fresh.avg_price, fresh.max_price, fresh.min_price, fresh.peak_hour,
       fresh.valley_hour
FROM (${daily_stats}) fresh FULL JOIN stored_daily_stats stored USING (series_id, price_date)
WHERE (fresh.avg_price, fresh.max_price, fresh.min_price, fresh.peak_hour, fresh.valley_hour)
      IS DISTINCT FROM (stored.avg_price, stored.max_price, stored.min_price, stored.peak_hour, stored.valley_hour)
