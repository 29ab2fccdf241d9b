WITH totals AS (
    SELECT DISTINCT order_id, currency, placed_at::DATE AS placed_on,
           list_sum(list_transform(
               order_lines, lambda line: line.quantity * line.unit_price::DECIMAL(25, 2))) AS total
    FROM order_docs
)
SELECT order_id, totals.currency, total::DOUBLE AS amount, rate_date, rate,
       round(total * rate, 2)::DOUBLE AS home_amount
FROM totals
LEFT JOIN fx_rates
    ON totals.currency = fx_rates.currency AND rate IS NOT NULL AND rate_date <= placed_on
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rate_date DESC, rate_id DESC) = 1
