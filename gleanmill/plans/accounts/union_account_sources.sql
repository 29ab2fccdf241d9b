SELECT source, account_id, record_id, seq, name, email, phone, postcode, segment, balance
FROM (
    SELECT 'accounts' AS source, * FROM accounts
    UNION ALL BY NAME SELECT 'account_changes' AS source, * FROM account_changes
    UNION ALL BY NAME SELECT 'contact_cards' AS source, * FROM contact_cards
)
