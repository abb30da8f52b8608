WITH prices AS (SELECT *, series_id AS grp FROM price_history)
SELECT grp AS series_id, * EXCLUDE (grp) FROM (${extreme_bands})
