WITH order_heads AS (
    SELECT order_id::VARCHAR AS order_id, account_id::VARCHAR AS account_id, status, currency,
           delivery.method AS "delivery.method",
           delivery.address.territory AS "delivery.address.territory",
           delivery.address.postcode AS "delivery.address.postcode"
    FROM order_docs
), cells (source, path, value) AS (
    SELECT 'accounts', * FROM (UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (balance, updated_on))::VARCHAR FROM accounts) ON COLUMNS(*))
    UNION ALL SELECT 'account_extracts', * FROM (UNPIVOT (
        SELECT COLUMNS(*)::VARCHAR FROM account_extracts) ON COLUMNS(*))
    UNION ALL SELECT 'account_changes', * FROM (UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (changed_at, balance))::VARCHAR FROM account_changes
    ) ON COLUMNS(*))
    UNION ALL SELECT 'contact_cards', * FROM (UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (captured_on))::VARCHAR FROM contact_cards) ON COLUMNS(*))
    UNION ALL SELECT 'match_reviews', * FROM (UNPIVOT (
        SELECT COLUMNS('_id$')::VARCHAR FROM match_reviews) ON COLUMNS(*))
    UNION ALL SELECT 'order_docs', * FROM (UNPIVOT order_heads ON COLUMNS(*))
    UNION ALL SELECT 'order_docs', 'order_lines.sku', unnest(order_lines).sku FROM order_docs
    UNION ALL SELECT 'activity_log', * FROM (UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (ts, received_at, value))::VARCHAR FROM activity_log
    ) ON COLUMNS(*))
    UNION ALL SELECT 'products', * FROM (UNPIVOT (
        SELECT sku, name, category FROM products) ON COLUMNS(*))
    UNION ALL SELECT 'fx_rates', * FROM (UNPIVOT (
        SELECT rate_id::VARCHAR AS rate_id, currency FROM fx_rates) ON COLUMNS(*))
), counts AS (
    SELECT source, source || '.' || path AS name, value, count(*) AS n
    FROM cells WHERE value IS NOT NULL GROUP BY ALL
), described AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS n_values,
           sum(n) OVER (PARTITION BY name) AS n_rows
    FROM counts
)
SELECT a.name AS from_column, b.name AS to_column, a.n_values AS n_from, b.n_values AS n_to,
       count(*) AS n_shared, count(*) / a.n_values AS containment,
       (a.n_rows - sum(a.n))::BIGINT AS n_unmatched, b.n_rows = b.n_values AS to_is_unique
FROM described a JOIN described b ON a.value = b.value AND a.source != b.source
GROUP BY a.name, b.name, a.n_values, b.n_values, a.n_rows, b.n_rows
HAVING 2 * count(*) >= a.n_values
