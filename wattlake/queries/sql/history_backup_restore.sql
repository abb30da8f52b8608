SELECT *, price_date::VARCHAR AS date_text,
       strftime(min(price_date) OVER (), '%Y%m%d') || '_' || strftime(max(price_date) OVER (), '%Y%m%d') AS backup_span
FROM price_history
