WITH known AS (${hourly_values}), grid AS (
    SELECT series_id, unnest(generate_series(min(local_time), max(local_time), INTERVAL 1 HOUR)) AS local_time
    FROM known GROUP BY series_id
)
SELECT grid.*,
       earlier.value + (later.value - earlier.value) * date_diff('hour', earlier.local_time, grid.local_time)
           / greatest(date_diff('hour', earlier.local_time, later.local_time), 1) AS price,
       greatest(date_diff('hour', earlier.local_time, later.local_time) - 1, 0)::INT AS gap_hours
FROM grid
ASOF JOIN known earlier ON earlier.series_id = grid.series_id AND grid.local_time >= earlier.local_time
ASOF JOIN known later ON later.series_id = grid.series_id AND grid.local_time <= later.local_time
