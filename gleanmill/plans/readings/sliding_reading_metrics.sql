WITH placed AS (
    SELECT series, if(isfinite(y), y, NULL) AS power,
           time_bucket(INTERVAL 2 HOUR, ts) - to_hours(unnest([0, 2, 4])) AS window_start
    FROM readings
    WHERE ts IS NOT NULL
)
SELECT series, window_start, window_start + INTERVAL 6 HOUR AS window_end,
       count(*) AS n_readings, count(power) AS n_values,
       min(power) AS min_y, max(power) AS max_y, avg(power) AS mean_y
FROM placed
GROUP BY series, window_start
