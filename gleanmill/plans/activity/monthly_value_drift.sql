WITH valued AS (
    SELECT DISTINCT event_id, event_type, date_trunc('month', ts)::DATE AS event_month, value
    FROM activity_log
    WHERE ts IS NOT NULL AND value IS NOT NULL
), pooled AS (
    SELECT event_type, event_month, value, 1 AS present, 0 AS past FROM valued
    UNION ALL
    SELECT event_type, (event_month + INTERVAL 1 MONTH)::DATE, value, 0, 1 FROM valued
), gaps AS (
    SELECT *, abs(sum(present) OVER rising / nullif(sum(present) OVER whole, 0)
                  - sum(past) OVER rising / nullif(sum(past) OVER whole, 0)) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY event_type, event_month),
           rising AS (PARTITION BY event_type, event_month ORDER BY value)
)
SELECT event_type, event_month, sum(present)::BIGINT AS n_values, sum(past)::BIGINT AS n_previous,
       max(gap) AS drift
FROM gaps
GROUP BY 1, 2
HAVING n_values > 0
