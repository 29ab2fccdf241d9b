WITH lines AS (
    SELECT count(*) AS n_checked,
           count(*) FILTER (l_shipdate IS NULL) AS shipdate_filled,
           count(*) FILTER (l_quantity IS NULL OR isnan(l_quantity) OR l_quantity <= 0)
               AS quantity_positive,
           count(*) - count(DISTINCT (l_orderkey, l_linenumber)) AS line_key_unique,
           count(*) FILTER (o_orderkey IS NULL) AS order_exists,
           count(*) FILTER (l_partkey IS NOT NULL AND p_partkey IS NULL) AS part_exists,
           count(*) FILTER ((l_shipdate >= o_orderdate) IS NOT TRUE) AS shipped_after_order
    FROM lineitem
    LEFT JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN part ON l_partkey = p_partkey
)
SELECT rule, n_checked, n_violations
FROM (UNPIVOT lines ON COLUMNS(* EXCLUDE n_checked) INTO NAME rule VALUE n_violations)
UNION ALL
SELECT 'order_has_lines', count(*),
       count(*) FILTER (o_orderkey NOT IN (SELECT l_orderkey FROM lineitem))
FROM orders
