WITH known AS (${hourly_values})
SELECT actual.series_id, lag_days, count(*) AS pair_count, avg(abs(actual.value - earlier.value)) AS mean_abs_error,
       sqrt(avg(pow(actual.value - earlier.value, 2))) AS rms_error
FROM (SELECT *, unnest([1, 7]) AS lag_days FROM known) actual
JOIN known earlier
    ON earlier.series_id = actual.series_id AND earlier.local_time = actual.local_time - to_days(lag_days)
GROUP BY ALL
