WITH items AS (
    SELECT order_id, sku, count(*) OVER (PARTITION BY sku) AS n
    FROM (${distinct_lines})
    WHERE sku IS NOT NULL AND quantity > 0
    GROUP BY order_id, sku
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS n_both,
       n_both / a.n AS confidence_ab, n_both / b.n AS confidence_ba,
       n_both * (SELECT count(DISTINCT order_id) FROM items) / (a.n * b.n) AS lift
FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.n, b.n
HAVING n_both >= 3
