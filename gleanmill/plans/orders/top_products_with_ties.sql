WITH sold AS (
    SELECT date_trunc('month', placed_at)::DATE AS order_month, sku, sum(quantity)::BIGINT AS units
    FROM (${distinct_lines})
    WHERE placed_at IS NOT NULL AND sku IS NOT NULL AND quantity IS NOT NULL
    GROUP BY 1, 2
)
SELECT order_month, sku, category, units,
       rank() OVER (PARTITION BY order_month, category ORDER BY units DESC)::INTEGER AS place
FROM sold LEFT JOIN products USING (sku)
QUALIFY place <= 3
