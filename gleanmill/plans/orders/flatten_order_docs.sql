SELECT order_id, account_id, placed_at, status, currency,
       delivery.method AS delivery_method,
       delivery.address.territory AS delivery_address_territory,
       delivery.address.postcode AS delivery_address_postcode,
       line_no::INTEGER AS line_no,
       order_lines[line_no + 1].sku AS order_lines_sku,
       order_lines[line_no + 1].quantity AS order_lines_quantity,
       order_lines[line_no + 1].unit_price AS order_lines_unit_price
FROM (
    SELECT *, unnest(if(len(order_lines) > 0, range(len(order_lines)), [NULL])) AS line_no
    FROM order_docs
)
