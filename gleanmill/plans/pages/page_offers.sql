-- Every offer of every good fetch. Nested tables and rare entities are beyond this statement.
WITH fetches AS (
    SELECT *, fetched_at IS NOT NULL AND row_number() OVER (
                  PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC
              ) = 1 AS is_current,
           regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'g')
               .regexp_extract_all(
                   '(?s)(?i:<table[^>]*\sclass=)["'']?offers["'']?>.*?(?i:</table>|$)')
               .array_to_string('')
               .regexp_split_to_array('(?i)<tr\b[^>]*>')
               .list_transform(lambda line: regexp_split_to_array(line, '(?i)<td\b[^>]*>')[2:])
               .list_filter(lambda cells: len(cells) = 3) AS offers
    FROM page_fetches
    WHERE status = 200 AND html IS NOT NULL
), texts AS (
    SELECT url, fetched_at, is_current, offer_no,
           list_transform(cells, lambda cell:
               regexp_replace(cell, '(?is)</t[dr]>.*|<[^>]*>', '', 'g')
                   .replace('&nbsp;', chr(160)).replace('&#8212;', chr(8212))
                   .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')
                   .regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS cell
    FROM (
        SELECT *, generate_subscripts(offers, 1) - 1 AS offer_no, unnest(offers) AS cells
        FROM fetches
    )
)
SELECT url, offer_no::INTEGER AS offer_no, fetched_at, nullif(upper(cell[1]), '') AS sku,
       cell[2] AS product_name,
       TRY_CAST(regexp_replace(cell[3], '[\s\pZ]', '', 'g').replace(',', '.')
                    .regexp_extract('^[0-9]{1,10}(\.[0-9]{1,2})?$') AS DECIMAL(12, 2)) AS price,
       is_current
FROM texts
