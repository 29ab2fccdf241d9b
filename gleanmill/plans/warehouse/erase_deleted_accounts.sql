WITH erased AS (
    SELECT account_id FROM account_changes GROUP BY account_id HAVING arg_max(op, seq) = 'D'
), emails AS (
    SELECT lower(trim(email, ' ')) AS address
    FROM accounts SEMI JOIN erased USING (account_id) WHERE contains(email, '@')
)
SELECT 'accounts' AS source, account_id AS row_key,
       if(parent_id IN (FROM erased), NULL, parent_id) AS account_ref, postcode
FROM accounts ANTI JOIN erased USING (account_id)
UNION ALL
SELECT 'account_changes', seq, account_id, NULL
FROM account_changes ANTI JOIN erased USING (account_id)
UNION ALL
SELECT 'activity_log', event_id, account_id, NULL
FROM activity_log ANTI JOIN erased USING (account_id)
UNION ALL
SELECT 'order_docs', order_id, account_id, delivery.address.postcode
FROM order_docs ANTI JOIN erased USING (account_id)
UNION ALL
SELECT 'order_docs', order_id, NULL, NULL FROM order_docs SEMI JOIN erased USING (account_id)
UNION ALL
SELECT 'contact_cards', record_id, NULL, postcode
FROM contact_cards ANTI JOIN emails ON lower(trim(email, ' ')) = address
