WITH cells (column_name, content, number) AS (
    SELECT 'o_orderkey', o_orderkey::VARCHAR, o_orderkey::DOUBLE FROM orders
    UNION ALL SELECT 'o_custkey', o_custkey::VARCHAR, o_custkey FROM orders
    UNION ALL SELECT 'o_orderstatus', o_orderstatus, NULL FROM orders
    UNION ALL SELECT 'o_orderdate', o_orderdate::VARCHAR, NULL FROM orders
    UNION ALL SELECT 'o_orderpriority', o_orderpriority, NULL FROM orders
    UNION ALL SELECT 'o_totalprice', if(price = 0, '0', price::VARCHAR), price
    FROM (SELECT if(isfinite(o_totalprice), o_totalprice, NULL) AS price FROM orders)
)
SELECT column_name, count(*) AS n_rows, count(*) - count(content) AS n_nulls,
       count(DISTINCT content) AS n_distinct,
       min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value, stddev_samp(number) AS stddev_value,
       quantile_cont(number, 0.25) AS q1,
       quantile_cont(number, 0.5) AS q2,
       quantile_cont(number, 0.75) AS q3
FROM cells
GROUP BY column_name
