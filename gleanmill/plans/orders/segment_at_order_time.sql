SELECT order_id, doc.account_id, placed_at,
       CASE WHEN op = 'D' THEN 'deleted'
            WHEN op IS NOT NULL THEN 'change'
            WHEN base.account_id IS NOT NULL AND placed_at IS NOT NULL THEN 'base'
            ELSE 'none' END AS basis,
       CASE basis WHEN 'change' THEN change.territory WHEN 'base' THEN base.territory END
           AS territory,
       CASE basis WHEN 'change' THEN change.segment WHEN 'base' THEN base.segment END AS segment
FROM order_docs AS doc
LEFT JOIN accounts AS base ON base.account_id = doc.account_id
LEFT JOIN account_changes AS change
    ON change.account_id = doc.account_id AND changed_at <= placed_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, seq DESC) = 1
