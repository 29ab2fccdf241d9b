WITH customers AS (
    SELECT o_custkey,
           (max(max(o_orderdate::DATE)) OVER () - max(o_orderdate::DATE))::INTEGER AS recency_days,
           count(*) AS n_orders,
           coalesce(sum(TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(12, 2))), 0) AS total,
           count(*) OVER () AS n
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    GROUP BY o_custkey
)
SELECT o_custkey, recency_days, n_orders, total::DOUBLE AS total_value,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total) - 1) // n)::INTEGER AS m_score
FROM customers
