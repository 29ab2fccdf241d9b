SELECT r_name AS region,
       year(o_orderdate)::INTEGER AS order_year,
       count(*) AS n_lines,
       sum(TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(12, 2))
           * (1 - TRY_CAST(l_discount::VARCHAR AS DECIMAL(4, 2))))::DOUBLE AS revenue
FROM lineitem
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2
