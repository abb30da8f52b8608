WITH ranges AS (
    SELECT series_id, min(price) AS lo, max(price) AS hi FROM price_history WHERE price IS NOT NULL GROUP BY series_id
), bins AS (
    SELECT *, unnest(generate_series(1, if(hi > lo, 30, 1)))::INT AS bin_no FROM ranges
), binned AS (
    SELECT series_id, price, if(hi > lo, least(1 + floor(30 * (price - lo) / (hi - lo)), 30), 1)::INT AS bin_no
    FROM price_history JOIN ranges USING (series_id)
)
SELECT series_id, bin_no, round(lo + (bin_no - 1) * (hi - lo) / 30, 9) AS bin_low,
       round(lo + bin_no * (hi - lo) / 30, 9) AS bin_high, count(price) AS price_count
FROM bins LEFT JOIN binned USING (series_id, bin_no)
GROUP BY series_id, bin_no, lo, hi
