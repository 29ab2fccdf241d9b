-- All columns but member_key, whose values are arbitrary, after both runs of build_star_schema.
WITH facts AS (
    SELECT account_id, if(placed_at < '2024-04-01', 1, 2) AS run, unnest(order_lines) AS line
    FROM (SELECT DISTINCT * FROM order_docs)
), mentions (dimension, natural_key, is_master, name, run, n_lines, units) AS (
    SELECT 'account', account_id::VARCHAR, false, NULL, run, 1, line.quantity FROM facts
    UNION ALL SELECT 'product', line.sku, false, NULL, run, 1, line.quantity FROM facts
    UNION ALL SELECT 'account', account_id::VARCHAR, true, name, 2, 0, 0 FROM accounts
    UNION ALL SELECT 'product', sku, true, name, 1, 0, 0 FROM products
    UNION ALL SELECT unnest(['account', 'product']), NULL, false, NULL, 1, 0, 0
)
SELECT dimension, natural_key,
       CASE WHEN natural_key IS NULL THEN 'unknown'
            WHEN bool_or(is_master) THEN 'master' ELSE 'inferred' END AS origin,
       max(name) AS name, min(run) AS first_run,
       sum(n_lines)::BIGINT AS n_lines, coalesce(sum(units), 0)::BIGINT AS units
FROM mentions
GROUP BY dimension, natural_key
