WITH totals AS (
    SELECT event_type, date_trunc('hour', ts) AS hour_start, sum(value) AS total
    FROM (SELECT DISTINCT * FROM activity_log WHERE ts IS NOT NULL)
    GROUP BY 1, 2
), all_hours AS (
    SELECT event_type,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM totals
    GROUP BY event_type
), dense AS (
    SELECT event_type, hour_start, coalesce(sum(total), 0) AS total
    FROM (FROM totals UNION ALL BY NAME FROM all_hours)
    GROUP BY 1, 2
)
SELECT event_type, hour_start, total::DOUBLE AS total_value,
       (sum(total) OVER series)::DOUBLE AS running_total,
       avg(total) OVER (series ROWS 23 PRECEDING) AS moving_mean,
       (total - lag(total) OVER series)::DOUBLE / nullif(lag(total) OVER series, 0)::DOUBLE
           AS growth
FROM dense
WINDOW series AS (PARTITION BY event_type ORDER BY hour_start)
