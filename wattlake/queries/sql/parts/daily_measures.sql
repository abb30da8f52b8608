-- The five daily measures, as aggregates over one day's curated prices.
${exact_mean} AS avg_price,
max(price) AS max_price,
min(price) AS min_price,
first(price_hour ORDER BY price DESC, price_hour) AS peak_hour,
first(price_hour ORDER BY price, price_hour) AS valley_hour
