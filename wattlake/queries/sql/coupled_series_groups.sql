WITH RECURSIVE curves AS (
    SELECT series_id, price_date, list(lowest ORDER BY price_hour) AS curve
    FROM (SELECT series_id, price_date, price_hour, min(price) AS lowest FROM price_history GROUP BY ALL)
    GROUP BY ALL HAVING count(lowest) = 24 AND min(lowest) < max(lowest)
), links AS (
    SELECT DISTINCT a.series_id, b.series_id AS other FROM curves a JOIN curves b USING (price_date, curve)
), reached AS (
    SELECT DISTINCT series_id, series_id AS member FROM price_history
    UNION
    SELECT reached.series_id, other FROM reached JOIN links ON links.series_id = member
)
SELECT series_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY series_id
