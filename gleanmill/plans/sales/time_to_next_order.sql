WITH order_days AS (
    SELECT DISTINCT o_custkey, o_orderdate::DATE AS day
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), waits AS (
    SELECT c_mktsegment AS segment,
           lead(day) OVER (PARTITION BY o_custkey ORDER BY day) AS next_day,
           (coalesce(next_day, (SELECT max(o_orderdate)::DATE FROM orders)) - day)::INTEGER AS days
    FROM order_days LEFT JOIN customer ON c_custkey = o_custkey
), steps AS (
    SELECT segment, days, count(next_day) AS n_ended, count(*) - count(next_day) AS n_open,
           sum(count(*)) OVER (PARTITION BY segment ORDER BY days DESC)::BIGINT AS n_waiting
    FROM waits
    GROUP BY segment, days
)
SELECT *,
       product(1 - n_ended / n_waiting) OVER (PARTITION BY segment ORDER BY days) AS share_waiting
FROM steps
