SELECT feed,
       lag(received_at) OVER (PARTITION BY feed ORDER BY received_at) AS silent_from,
       received_at AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 3600e6 AS silent_hours,
       count(*) AS n_backlog
FROM raw_records
GROUP BY feed, received_at
QUALIFY silent_until > silent_from + INTERVAL 6 HOUR
