WITH RECURSIVE held AS (
    SELECT record_id, lower(trim(email, ' ')) AS key FROM contact_cards WHERE contains(email, '@')
    UNION ALL
    SELECT record_id, regexp_replace(phone, '[^0-9]', '', 'g') AS key
    FROM contact_cards WHERE length(key) >= 7
), anchored AS (
    SELECT record_id, min(record_id) OVER (PARTITION BY key) AS anchor FROM held
), links (a, b) AS (
    SELECT record_id, anchor FROM anchored UNION SELECT anchor, record_id FROM anchored
), reached (record_id, origin) AS (
    SELECT record_id, record_id FROM contact_cards
    UNION
    SELECT b, origin FROM reached JOIN links ON a = record_id WHERE origin < b
)
SELECT record_id, min(origin) AS entity_id, count(*) OVER (PARTITION BY min(origin)) AS entity_size
FROM reached
GROUP BY record_id
