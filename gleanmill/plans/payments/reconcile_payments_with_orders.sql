WITH owed AS (
    ${amounts_due}
), compared AS (
    SELECT order_id, due, coalesce(sum(amount), 0) AS paid, count(payment_id) AS n_payments,
           count(payment_id) FILTER (payment.currency IS DISTINCT FROM owed.currency) AS n_foreign
    FROM owed FULL JOIN (${load_payment_feeds}) AS payment USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY order_id, due
)
SELECT order_id, due::DOUBLE AS due, paid::DOUBLE AS paid, n_payments,
       CASE WHEN compared.due IS NULL THEN 'no_order'
            WHEN n_foreign > 0 THEN 'wrong_currency'
            WHEN compared.paid = compared.due THEN 'settled'
            WHEN n_payments = 0 THEN 'unpaid'
            WHEN compared.paid < compared.due THEN 'underpaid'
            ELSE 'overpaid' END AS outcome
FROM compared
