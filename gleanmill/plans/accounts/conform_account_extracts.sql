SELECT * REPLACE (coalesce(segment, 'unknown') AS segment)
FROM (${typed_extracts})
