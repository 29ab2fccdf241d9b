WITH observations (sku, source, price, observed_at) AS (
    SELECT sku, 'page', price, fetched_at FROM (${page_offers})
    UNION ALL
    SELECT sku, 'order', unit_price, placed_at
    FROM (${orders.distinct_lines}) WHERE currency = 'QOR'
    UNION ALL
    SELECT sku, 'catalog', list_price, NULL FROM products
)
SELECT *, count(*) OVER (PARTITION BY sku, source) AS n_observations
FROM observations SEMI JOIN products USING (sku)
WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku, source ORDER BY observed_at DESC NULLS LAST, price) = 1
