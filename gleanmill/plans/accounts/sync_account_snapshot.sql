SELECT account_id, name, territory, segment, balance, seq AS last_seq
FROM account_changes
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1 AND op <> 'D'
UNION ALL
SELECT account_id, name, territory, segment, balance, NULL
FROM accounts ANTI JOIN account_changes USING (account_id)
