SELECT order_id, account_id, placed_at, currency,
       (generate_subscripts(order_lines, 1) - 1)::INTEGER AS line_no,
       unnest(order_lines, recursive := true)
FROM (SELECT DISTINCT * FROM order_docs)
