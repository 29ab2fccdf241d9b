WITH compared AS (
    SELECT url, fetched_at, if(status = 200, html, NULL) AS page,
           lag(page IGNORE NULLS) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS earlier
    FROM page_fetches
    WHERE fetched_at IS NOT NULL
)
SELECT url, count(*) AS n_fetches, count(*) - count(page) AS n_failed,
       count(*) FILTER (page <> earlier) AS n_changes,
       (max(epoch_us(fetched_at)) FILTER (page IS NOT NULL)
        - min(epoch_us(fetched_at)) FILTER (page IS NOT NULL)) / 86400e6 / nullif(n_changes, 0)
           AS days_per_change
FROM compared
GROUP BY url
