-- One row per event. members is its props if they are one JSON object.
SELECT *, if(json_type(members, '$.sku') = 'VARCHAR', members ->> '$.sku', NULL) AS sku
FROM (
    SELECT DISTINCT *,
           CASE WHEN NOT json_valid(props) THEN NULL
                WHEN json_type(props) = 'OBJECT' THEN props END AS members
    FROM activity_log
)
