WITH visits AS (
    SELECT DISTINCT account_id, ts::DATE AS visited
    FROM activity_log
    WHERE account_id IS NOT NULL AND ts IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY))::DATE AS event_date
    FROM visits
)
SELECT event_date,
       count(DISTINCT account_id) FILTER (visited = event_date) AS active_1d,
       count(DISTINCT account_id) FILTER (visited > event_date - 7) AS active_7d,
       count(DISTINCT account_id) AS active_30d
FROM calendar LEFT JOIN visits ON visited BETWEEN event_date - 29 AND event_date
GROUP BY event_date
