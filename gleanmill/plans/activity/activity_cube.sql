SELECT grouping(event_month, event_type, segment)::INTEGER AS "grouping_id",
       event_month, event_type, segment,
       count(*) AS n_events, count(DISTINCT account_id) AS n_accounts,
       sum(value)::DOUBLE AS total_value
FROM (SELECT DISTINCT *, date_trunc('month', ts)::DATE AS event_month FROM activity_log)
LEFT JOIN accounts USING (account_id)
GROUP BY CUBE (event_month, event_type, segment)
HAVING count(*) > 0
