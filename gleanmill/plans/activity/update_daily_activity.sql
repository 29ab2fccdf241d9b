-- The summary after a first run over the whole log.
SELECT ts::DATE AS event_date, event_type, count(*) AS n_events,
       count(DISTINCT account_id) AS n_accounts, sum(value)::DOUBLE AS total_value, 1 AS load_run
FROM (SELECT DISTINCT * FROM activity_log WHERE ts IS NOT NULL)
GROUP BY 1, 2
