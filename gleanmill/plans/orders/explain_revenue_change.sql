WITH lines AS (
    SELECT order_id, account_id, date_trunc('month', placed_at)::DATE AS order_month,
           delivery.address.territory AS territory, unnest(order_lines, recursive := true)
    FROM (SELECT DISTINCT * FROM order_docs)
    WHERE status IS DISTINCT FROM 'cancelled' AND placed_at IS NOT NULL
), sums AS (
    SELECT order_month, grouping(lines.territory, segment, category) AS free,
           lines.territory, segment, category,
           sum(round(quantity::DECIMAL(20, 0) * unit_price * rate, 2))::VARCHAR::DOUBLE AS amount
    FROM lines
    JOIN (${convert_order_currency}) USING (order_id)
    LEFT JOIN products USING (sku)
    LEFT JOIN accounts USING (account_id)
    GROUP BY order_month, CUBE (lines.territory, segment, category)
), cells AS (
    SELECT (order_month + to_months(lag))::DATE AS order_month, free, territory, segment, category,
           coalesce(sum(amount) FILTER (lag = 1), 0) AS previous_revenue,
           coalesce(sum(amount) FILTER (lag = 0), 0) AS revenue
    FROM (SELECT *, unnest([0, 1]) AS lag FROM sums)
    GROUP BY 1, 2, 3, 4, 5
), striking AS (
    SELECT cell.*,
           cell.previous_revenue * total.revenue / total.previous_revenue AS expected_revenue,
           cell.revenue - expected_revenue AS excess
    FROM cells AS cell
    JOIN cells AS total ON total.order_month = cell.order_month AND total.free = 7
    WHERE cell.free < 7 AND total.revenue > 0 AND total.previous_revenue > 0
      AND abs(excess) >= 0.005 * total.revenue AND abs(excess) >= 0.25 * abs(expected_revenue)
)
SELECT order_month,
       concat_ws(',', if(free & 4 = 0, 'territory', NULL), if(free & 2 = 0, 'segment', NULL),
                 if(free & 1 = 0, 'category', NULL)) AS explained_by,
       territory, segment, category, previous_revenue, revenue, expected_revenue, excess
FROM striking AS cell
WHERE NOT EXISTS (
    FROM striking AS wider
    WHERE wider.order_month = cell.order_month AND sign(wider.excess) = sign(cell.excess)
      AND wider.free > cell.free AND wider.free & cell.free = cell.free
      AND (wider.free & 4 > 0 OR wider.territory IS NOT DISTINCT FROM cell.territory)
      AND (wider.free & 2 > 0 OR wider.segment IS NOT DISTINCT FROM cell.segment)
      AND (wider.free & 1 > 0 OR wider.category IS NOT DISTINCT FROM cell.category)
)
