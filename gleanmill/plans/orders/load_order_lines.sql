SELECT order_id, line_no, placed_at::DATE AS order_date, account_id, segment, sku, category,
       quantity, currency, (quantity * unit_price::DECIMAL(25, 2))::DOUBLE AS amount
FROM (${distinct_lines})
LEFT JOIN products USING (sku)
LEFT JOIN accounts USING (account_id)
WHERE sku IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND placed_at IS NOT NULL
