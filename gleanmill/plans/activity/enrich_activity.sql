SELECT event_id, account_id, event_type, accounts.account_id IS NOT NULL AS has_account,
       territory, segment, sku, category, list_price
FROM (${event_objects})
LEFT JOIN accounts USING (account_id)
LEFT JOIN products USING (sku)
