WITH observations AS (
    SELECT url, sku, fetched_at, min(price) AS lowest,
           lag(lowest) OVER (PARTITION BY url, sku ORDER BY fetched_at) AS earlier
    FROM (${page_offers})
    WHERE fetched_at IS NOT NULL AND sku IS NOT NULL AND price IS NOT NULL
    GROUP BY url, sku, fetched_at
), numbered AS (
    SELECT *, count(*) FILTER (lowest <> earlier)
                  OVER (PARTITION BY url, sku ORDER BY fetched_at) AS run
    FROM observations
)
SELECT url, sku, min(fetched_at) AS valid_from, lead(valid_from) OVER runs AS valid_to,
       lowest AS price, lag(lowest) OVER runs AS previous_price, count(*) AS n_observations
FROM numbered
GROUP BY url, sku, run, lowest
WINDOW runs AS (PARTITION BY url, sku ORDER BY run)
