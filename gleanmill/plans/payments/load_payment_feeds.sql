SELECT payment_id, order_id, paid_at, amount, currency, memo, record_id, feed,
       count(*) OVER (PARTITION BY payment_id) AS n_versions
FROM (${payment_records})
WHERE route = 'accepted'
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at DESC, record_id DESC) = 1
