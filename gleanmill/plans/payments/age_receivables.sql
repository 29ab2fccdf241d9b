WITH balances AS (
    SELECT account_id, owed.currency, DATE '2024-06-30' - placed_at::DATE AS age,
           due - coalesce(sum(amount), 0) AS balance
    FROM (${amounts_due}) AS owed
    LEFT JOIN (${load_payment_feeds}) AS payment
        ON payment.order_id = owed.order_id
        AND payment.currency IS NOT DISTINCT FROM owed.currency
        AND paid_at < '2024-07-01'
    GROUP BY owed.order_id, account_id, owed.currency, placed_at, due
)
SELECT account_id, currency, count(*) AS n_orders, sum(balance)::DOUBLE AS open_amount,
       sum(if(age <= 30, balance, 0))::DOUBLE AS days_0_to_30,
       sum(if(age BETWEEN 31 AND 60, balance, 0))::DOUBLE AS days_31_to_60,
       sum(if(age BETWEEN 61 AND 90, balance, 0))::DOUBLE AS days_61_to_90,
       sum(if(age > 90, balance, 0))::DOUBLE AS days_over_90
FROM balances
WHERE age >= 0 AND balance > 0
GROUP BY 1, 2
