-- XML is read here only as flat elements, each one CDATA section or text with the five entities.
WITH layouts AS (
    SELECT *,
           ['payment_id', 'order_id', 'paid_at', 'amount', 'currency', 'memo'] AS names,
           '("(?:[^"]|"")*"|[^,"][^,]*|)' AS csv_field,
           raw.regexp_replace('(?s)<!--.*?-->', '', 'g')
              .regexp_replace('(<\w+)( \w+="[^"<]*")+', '\1', 'g') AS markup,
           if(fmt = 'json' AND json_valid(raw), raw, NULL) AS document
    FROM raw_records
), split AS (
    SELECT *, CASE
        WHEN fmt = 'csv' AND regexp_full_match(raw, csv_field || repeat(',' || csv_field, 5))
        THEN list_transform(
            regexp_extract_all(',' || raw, ',' || csv_field, 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field))
        WHEN json_type(document) = 'OBJECT'
             AND NOT list_has_any(list_transform(names, lambda name: json_type(document, name)),
                                  ['OBJECT', 'ARRAY', 'BOOLEAN'])
        THEN list_transform(names, lambda name: if(
            json_type(document, name) = 'DOUBLE',
            regexp_extract(document, '"' || name || '"\s*:\s*([-+.0-9eE]+)', 1),
            coalesce(json_extract_string(document, name), '')))
        WHEN fmt = 'xml'
             AND regexp_full_match(
                 markup,
                 '\s*<payment>(\s*(<\w+/>|<\w+>(<!\[CDATA\[[^\]]*]]>|([^<&]|&\w+;)*)</\w+>))*'
                 || '\s*</payment>\s*')
        THEN list_transform(names, lambda name:
            regexp_extract(markup, '<' || name || '><!\[CDATA\[([^\]]*)', 1)
            || regexp_extract(markup, '<' || name || '>([^<]*)', 1)
                .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
                .replace('&apos;', '''').replace('&amp;', '&'))
        END AS fields
    FROM layouts
), checked AS (
    SELECT *, (regexp_full_match(fields[1], '[0-9]{0,18}')
               AND regexp_full_match(fields[2], '[0-9]{0,18}')
               AND (fields[3] = ''
                    OR regexp_full_match(
                           fields[3], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                       AND TRY_CAST(fields[3] AS TIMESTAMP) IS NOT NULL)
               AND regexp_full_match(fields[4], '(-?[0-9]{1,10}(\.[0-9]{1,2})?)?')
              ) IS NOT TRUE AS is_malformed,
           if(is_malformed, NULL, list_transform(fields, lambda field: nullif(field, ''))) AS kept
    FROM split
)
SELECT record_id, feed, fmt, received_at, raw, is_malformed,
       kept[1]::BIGINT AS payment_id, kept[2]::BIGINT AS order_id, kept[3]::TIMESTAMP AS paid_at,
       kept[4]::DECIMAL(12, 2) AS amount, kept[5] AS currency, kept[6] AS memo,
       CASE WHEN is_malformed THEN 'malformed'
            WHEN payment_id IS NULL OR paid_at IS NULL OR amount IS NULL THEN 'incomplete'
            ELSE 'accepted' END AS route
FROM checked
