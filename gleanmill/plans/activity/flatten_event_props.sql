WITH tagged AS (
    SELECT *, unnest(if(len(tags) > 0, range(len(tags)), [NULL]))::INTEGER AS tag_no
    FROM (SELECT *, json_extract(members, '$.tags[*]') AS tags FROM (${event_objects}))
)
SELECT event_id, tag_no,
       if(json_type(tags[tag_no + 1]) = 'VARCHAR', tags[tag_no + 1] ->> '$', NULL) AS tag,
       if(json_type(members, '$.k') IN ('BIGINT', 'UBIGINT'),
          TRY_CAST(members ->> '$.k' AS BIGINT), NULL) AS k,
       if(json_type(members, '$.device') = 'VARCHAR', members ->> '$.device', NULL) AS device,
       sku,
       if(json_type(members, '$.app.version') = 'VARCHAR', members ->> '$.app.version', NULL)
           AS app_version,
       if(json_type(members, '$.app.beta') = 'BOOLEAN', (members ->> '$.app.beta') = 'true', NULL)
           AS app_beta
FROM tagged
