WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY account_id ORDER BY placed_at NULLS LAST, order_id) AS n
    FROM (SELECT DISTINCT * FROM order_docs)
), pages AS (
    SELECT account_id, (n + 99) // 100 AS page_no,
           list(struct_pack(order_id, placed_at, status, currency, order_lines) ORDER BY n)
               AS orders
    FROM numbered
    GROUP BY ALL
)
SELECT account_id, coalesce(page_no, 1)::INT AS page_no,
       count(*) OVER (PARTITION BY account_id)::INT AS n_pages, name, segment,
       coalesce(orders, []) AS orders
FROM pages FULL JOIN accounts USING (account_id)
