WITH RECURSIVE held AS (
    SELECT account_id AS holder, account_id, balance
    FROM accounts JOIN (${account_group_roots}) USING (account_id)
    WHERE NOT is_cyclic
    UNION ALL
    SELECT holder, child.account_id, child.balance
    FROM accounts AS child JOIN held ON child.parent_id = held.account_id
), consolidated AS (
    SELECT holder AS account_id, count(*) - 1 AS n_owned,
           coalesce(sum(balance), 0)::DOUBLE AS consolidated_balance
    FROM held
    GROUP BY holder
)
SELECT account_id, n_owned, consolidated_balance
FROM accounts LEFT JOIN consolidated USING (account_id)
