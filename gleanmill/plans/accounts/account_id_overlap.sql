WITH mentions (account_id, source) AS (
    SELECT account_id, 'accounts' FROM accounts
    UNION ALL SELECT account_id, 'account_changes' FROM account_changes
    UNION ALL SELECT account_id, 'account_extracts' FROM (${typed_extracts})
    UNION ALL SELECT account_id, 'activity_log' FROM activity_log
    UNION ALL SELECT account_id, 'order_docs' FROM order_docs
)
SELECT sources, count(*) AS n_accounts, sum(n)::BIGINT AS n_rows
FROM (
    SELECT list_sort(list(DISTINCT source)) AS sources, count(*) AS n
    FROM mentions
    WHERE account_id IS NOT NULL
    GROUP BY account_id
)
GROUP BY sources
