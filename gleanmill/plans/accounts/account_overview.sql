WITH ordered AS (
    SELECT account_id, count(DISTINCT order_id) AS n_orders, max(placed_at) AS last_order_at
    FROM order_docs
    GROUP BY account_id
), active AS (
    SELECT account_id, count(*) AS n_events, max(ts) AS last_event_at,
           sum(value) FILTER (event_type = 'purchase') AS spent
    FROM (SELECT DISTINCT * FROM activity_log)
    GROUP BY account_id
), changed AS (
    SELECT account_id, count(DISTINCT seq) AS n_changes FROM account_changes GROUP BY account_id
)
SELECT account_id, known IS NOT NULL AS in_accounts, segment,
       coalesce(n_orders, 0) AS n_orders, last_order_at,
       coalesce(n_events, 0) AS n_events, last_event_at,
       coalesce(spent, 0)::DOUBLE AS purchase_value,
       coalesce(n_changes, 0) AS n_changes
FROM (SELECT account_id, segment, true AS known FROM accounts)
FULL JOIN ordered USING (account_id)
FULL JOIN active USING (account_id)
FULL JOIN changed USING (account_id)
WHERE account_id IS NOT NULL
