WITH parts AS (
    SELECT l_partkey, sum(TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(12, 2))) AS gross
    FROM lineitem
    WHERE l_partkey IS NOT NULL
    GROUP BY l_partkey
    HAVING gross > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(gross) OVER best_first AS so_far,
           sum(gross) OVER () AS total
    FROM parts
    WINDOW best_first AS (ORDER BY gross DESC, l_partkey)
)
SELECT l_partkey, gross::DOUBLE AS gross_value, place,
       so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - gross < 0.80 * total THEN 'A'
            WHEN so_far - gross < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
