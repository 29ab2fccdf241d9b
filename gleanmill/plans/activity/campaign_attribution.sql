WITH logged AS (${event_objects})
SELECT purchase.event_id, purchase.account_id, purchase.value,
       touch.event_id AS touch_id, touch.members ->> '$.campaign' AS campaign
FROM (SELECT * FROM logged WHERE event_type = 'purchase') AS purchase
LEFT JOIN (
    SELECT * FROM logged WHERE event_type = 'click' AND json_type(members, '$.campaign') = 'VARCHAR'
) AS touch
    ON touch.account_id = purchase.account_id
    AND touch.ts BETWEEN purchase.ts - INTERVAL 7 DAY AND purchase.ts
QUALIFY row_number() OVER (
    PARTITION BY purchase.event_id ORDER BY touch.ts DESC, touch.event_id DESC) = 1
