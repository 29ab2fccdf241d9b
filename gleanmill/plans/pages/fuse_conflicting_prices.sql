WITH RECURSIVE claims AS (
    SELECT sku, lower(regexp_extract(url, '^[^:/?#]+://(?:[^/?#]*@)?([^/?#:]*)', 1)) AS host,
           min(price) AS price
    FROM (${page_offers})
    WHERE is_current AND sku IS NOT NULL AND price > 0 AND host <> ''
    GROUP BY ALL
), estimates (iteration, sku, host, price, level, weight) AS (
    SELECT 0, sku, host, price, NULL::DOUBLE, 1::DOUBLE FROM claims
    UNION ALL
    SELECT iteration + 1, sku, host, price, level,
           (count(other) OVER shop + 1) / (coalesce(sum((claim - other) ^ 2) OVER shop, 0) + 0.01)
    FROM (
        SELECT iteration, sku, host, price, ln(price::DOUBLE) AS claim,
               sum(weight * claim) OVER everyone / sum(weight) OVER everyone AS level,
               sum(weight * claim) OVER rivals / sum(weight) OVER rivals AS other
        FROM estimates
        WHERE iteration < 10
        WINDOW everyone AS (PARTITION BY sku),
               rivals AS (
                   PARTITION BY sku
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
    )
    WINDOW shop AS (PARTITION BY host)
)
SELECT sku, host, price, count(*) OVER (PARTITION BY sku) AS n_hosts, exp(level) AS fused_price,
       weight AS host_weight
FROM estimates
WHERE iteration = 10
