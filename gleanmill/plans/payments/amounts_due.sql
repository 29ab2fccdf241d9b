SELECT DISTINCT order_id, account_id, placed_at, currency,
       if(status = 'cancelled', 0, coalesce(list_sum(
           list_transform(order_lines, lambda line: line.quantity * line.unit_price::DECIMAL(25, 2))
       ), 0)) AS due
FROM order_docs
