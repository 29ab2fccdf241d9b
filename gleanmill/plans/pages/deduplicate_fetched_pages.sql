SELECT fetch_id, url, fetched_at, status, count(*) OVER (PARTITION BY html) AS n_copies
FROM page_fetches
QUALIFY row_number() OVER (PARTITION BY html ORDER BY fetched_at NULLS LAST, fetch_id) = 1
