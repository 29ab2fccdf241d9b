WITH totals AS (
    SELECT o_custkey, date_trunc('month', o_orderdate)::DATE AS order_month,
           coalesce(sum(TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(12, 2))), 0) AS total,
           order_month = min(order_month) OVER (PARTITION BY o_custkey) AS is_first
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    GROUP BY 1, 2
), carried AS (
    SELECT o_custkey, (order_month + INTERVAL 1 MONTH)::DATE AS order_month, total AS earlier
    FROM totals
)
SELECT order_month,
       sum(if(is_first, total, 0))::DOUBLE AS new_value,
       sum(if(NOT is_first AND earlier IS NULL, total, 0))::DOUBLE AS won_back_value,
       sum(if(total > earlier, total - earlier, 0))::DOUBLE AS grown_value,
       sum(if(total < earlier, total - earlier, 0))::DOUBLE AS shrunk_value,
       sum(if(total IS NULL, -earlier, 0))::DOUBLE AS lost_value,
       coalesce(sum(total), 0)::DOUBLE AS total_value
FROM totals FULL JOIN carried USING (o_custkey, order_month)
WHERE order_month <= (SELECT max(order_month) FROM totals)
GROUP BY order_month
