WITH sessions AS (
    SELECT session_start AS opens, session_end + INTERVAL 30 MINUTE AS closes
    FROM (${sessionize_activity})
), daily AS (
    SELECT day, greatest(opens, day) AS since, least(closes, day + INTERVAL 1 DAY) AS until
    FROM sessions, unnest(range(date_trunc('day', opens)::TIMESTAMP, closes, INTERVAL 1 DAY))
        AS days (day)
), moments AS (
    SELECT moment.day, moment.since, count(*) AS n_open
    FROM (SELECT DISTINCT day, since FROM daily) AS moment JOIN daily
        ON daily.day = moment.day AND daily.since <= moment.since AND moment.since < daily.until
    GROUP BY ALL
)
SELECT day::DATE AS event_date, n_open AS peak_sessions, since AS peak_at, mean_sessions
FROM moments JOIN (
    SELECT day, sum(epoch_us(until) - epoch_us(since)) / 86400e6 AS mean_sessions
    FROM daily GROUP BY day
) USING (day)
QUALIFY row_number() OVER (PARTITION BY day ORDER BY n_open DESC, since) = 1
