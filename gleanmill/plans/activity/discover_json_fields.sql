WITH RECURSIVE nodes AS (
    SELECT DISTINCT event_id, received_at, '$' AS path,
           if(json_valid(props), props, NULL)::JSON AS node
    FROM activity_log
    WHERE props IS NOT NULL
    UNION ALL
    SELECT event_id, received_at,
           parent.path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM (SELECT * FROM nodes WHERE json_type(node) IN ('ARRAY', 'OBJECT')) AS parent,
         json_each(node) AS child
)
SELECT path,
       CASE WHEN node IS NULL THEN 'invalid'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS json_type,
       count(DISTINCT event_id) AS n_events,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM nodes
GROUP BY 1, 2
