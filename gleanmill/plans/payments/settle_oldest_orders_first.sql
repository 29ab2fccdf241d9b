WITH owed AS (
    SELECT * FROM (${amounts_due}) WHERE account_id IS NOT NULL
), debts AS (
    SELECT *, sum(due) OVER (
               PARTITION BY account_id, currency ORDER BY placed_at NULLS FIRST, order_id
           ) AS owed_so_far
    FROM owed WHERE due > 0
), receipts AS (
    SELECT account_id, payment.currency, payment_id, paid_at, amount,
           sum(amount) OVER (
               PARTITION BY account_id, payment.currency ORDER BY paid_at NULLS FIRST, payment_id
           ) AS paid_so_far
    FROM (${load_payment_feeds}) AS payment JOIN owed USING (order_id)
    WHERE amount > 0
), shares AS (
    SELECT debts.account_id, debts.currency, order_id, placed_at, payment_id, paid_at,
           least(owed_so_far, paid_so_far) - greatest(owed_so_far - due, paid_so_far - amount)
               AS share
    FROM debts JOIN receipts
        ON debts.account_id = receipts.account_id
        AND debts.currency IS NOT DISTINCT FROM receipts.currency
    WHERE share > 0
), ledger AS (
    SELECT * FROM shares
    UNION ALL
    SELECT account_id, currency, order_id, placed_at, NULL, NULL,
           due - (SELECT coalesce(sum(share), 0) FROM shares WHERE order_id = debts.order_id)
    FROM debts
    UNION ALL
    SELECT account_id, currency, NULL, NULL, payment_id, paid_at,
           amount - (
               SELECT coalesce(sum(share), 0) FROM shares WHERE payment_id = receipts.payment_id)
    FROM receipts
)
SELECT * EXCLUDE (share), share::DOUBLE AS amount,
       (paid_at::DATE - placed_at::DATE)::INTEGER AS days_to_pay
FROM ledger
WHERE share > 0
