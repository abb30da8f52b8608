SELECT if(price_date >= DATE '2024-09-27', 'current', 'previous') AS period, *,
       min(price_date) OVER series AS first_date, max(price_date) OVER series AS last_update
FROM price_history
WINDOW series AS (PARTITION BY series_id)
QUALIFY price_date BETWEEN DATE '2024-08-28' AND DATE '2024-10-27'
