WITH RECURSIVE timeline AS (
    SELECT account_id, event_type, row_number() OVER in_order AS place,
           coalesce(ts > lag(ts) OVER in_order + INTERVAL 30 MINUTE, true) AS is_start
    FROM (SELECT DISTINCT event_id, account_id, ts, event_type FROM activity_log)
    WHERE account_id IS NOT NULL AND ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY account_id ORDER BY ts, event_id)
), steps AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY account_id ORDER BY place) AS session
    FROM timeline
), total AS (
    SELECT count(*) AS n FROM timeline WHERE is_start
), ends (path, account_id, session, place, n_sessions, n_with_prefix) AS (
    SELECT []::VARCHAR[], account_id, session, place - 1, NULL::BIGINT, NULL::BIGINT
    FROM steps WHERE is_start
    UNION ALL
    SELECT longer, account_id, session, place, count(*) OVER (PARTITION BY longer) AS n_longer,
           n_sessions
    FROM (
        SELECT list_append(path, event_type) AS longer, account_id, session, n_sessions,
               min(steps.place) AS place
        FROM ends JOIN steps USING (account_id, session)
        WHERE steps.place > ends.place AND event_type IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY n_longer >= 10 AND 50 * n_longer >= (SELECT n FROM total)
)
SELECT DISTINCT path, len(path)::INTEGER AS path_length, n_sessions,
       n_sessions / (SELECT n FROM total) AS support, n_sessions / n_with_prefix AS confidence
FROM ends
WHERE path <> []
