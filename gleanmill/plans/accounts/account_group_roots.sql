WITH RECURSIVE owned AS (
    SELECT account_id, account_id AS root_id, 0 AS depth, balance
    FROM accounts
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT child.account_id, root_id, depth + 1, child.balance
    FROM accounts AS child JOIN owned ON child.parent_id = owned.account_id
), grouped AS (
    SELECT account_id, root_id, depth,
           count(*) OVER (PARTITION BY root_id) AS group_size,
           (sum(balance) OVER (PARTITION BY root_id))::DOUBLE AS group_balance
    FROM owned
)
SELECT account_id, root_id, depth, group_size, group_balance, root_id IS NULL AS is_cyclic
FROM accounts LEFT JOIN grouped USING (account_id)
