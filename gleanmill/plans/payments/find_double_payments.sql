SELECT payment_id, order_id, paid_at, amount::DOUBLE AS amount, currency,
       lag(payment_id) OVER alike AS earlier_payment_id, lag(paid_at) OVER alike AS earlier_paid_at
FROM (${load_payment_feeds})
WHERE order_id IS NOT NULL AND paid_at IS NOT NULL AND amount > 0
WINDOW alike AS (PARTITION BY order_id, currency, amount ORDER BY paid_at, payment_id)
QUALIFY paid_at <= earlier_paid_at + INTERVAL 7 DAY
