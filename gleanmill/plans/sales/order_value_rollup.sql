SELECT grouping(r_name, n_name, c_mktsegment)::INTEGER AS "grouping_id",
       r_name AS region, n_name AS nation, c_mktsegment AS segment,
       count(*) AS n_orders,
       count(DISTINCT o_custkey) AS n_customers,
       sum(price)::DOUBLE AS total_value,
       avg(price) AS mean_value
FROM (SELECT *, TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(12, 2)) AS price FROM orders)
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY ROLLUP (r_name, n_name, c_mktsegment)
HAVING count(*) > 0
