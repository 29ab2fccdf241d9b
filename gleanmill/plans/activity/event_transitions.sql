WITH steps AS (
    SELECT event_type, lead(event_type) OVER journey AS later_type,
           (epoch_us(lead(ts) OVER journey) - epoch_us(ts)) / 1e6 AS pause,
           (pause <= 1800) IS NOT TRUE AS is_exit
    FROM (SELECT DISTINCT * FROM activity_log WHERE account_id IS NOT NULL AND ts IS NOT NULL)
    WINDOW journey AS (PARTITION BY account_id ORDER BY ts, event_id)
)
SELECT event_type, if(is_exit, NULL, later_type) AS next_type, is_exit, count(*) AS n_events,
       avg(pause) FILTER (NOT is_exit) AS mean_seconds,
       n_events / sum(n_events) OVER (PARTITION BY event_type) AS share
FROM steps
GROUP BY 1, 2, 3
