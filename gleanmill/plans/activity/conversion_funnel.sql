WITH dated AS (
    SELECT account_id, ts::DATE AS event_date, ts, event_type
    FROM activity_log
    WHERE account_id IS NOT NULL AND ts IS NOT NULL
), viewed AS (
    SELECT * FROM dated WHERE event_type = 'view'
), clicked AS (
    SELECT * FROM dated AS e SEMI JOIN viewed AS v
        ON e.account_id = v.account_id AND e.event_date = v.event_date AND e.ts > v.ts
    WHERE event_type = 'click'
), purchased AS (
    SELECT * FROM dated AS e SEMI JOIN clicked AS c
        ON e.account_id = c.account_id AND e.event_date = c.event_date AND e.ts > c.ts
    WHERE event_type = 'purchase'
)
SELECT event_date,
       count(DISTINCT account_id) FILTER (event_type = 'view') AS n_viewed,
       count(DISTINCT account_id) FILTER (event_type = 'click') AS n_clicked,
       count(DISTINCT account_id) FILTER (event_type = 'purchase') AS n_purchased,
       n_purchased / n_viewed AS conversion
FROM (FROM viewed UNION ALL FROM clicked UNION ALL FROM purchased)
GROUP BY event_date
