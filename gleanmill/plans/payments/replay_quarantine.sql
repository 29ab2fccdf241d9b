WITH records AS (
    ${payment_records}
), corrections AS (
    WITH raw_records AS (
        SELECT correction_id AS record_id, NULL AS feed, fmt, submitted_at AS received_at, raw
        FROM record_corrections
    )
    SELECT c.record_id, c.correction_id, payment_id, order_id, paid_at, amount, currency, memo
    FROM (${payment_records}) parsed JOIN record_corrections c ON c.correction_id = parsed.record_id
    WHERE route = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY c.record_id ORDER BY submitted_at, correction_id) = 1
), rejected AS (
    SELECT record_id, feed, received_at FROM records WHERE route != 'accepted'
), versions AS (
    FROM records WHERE route = 'accepted'
    UNION ALL BY NAME
    FROM rejected JOIN corrections USING (record_id)
)
SELECT record_id, feed, false AS is_quarantined, correction_id, payment_id, order_id, paid_at,
       amount, currency, memo, count(*) OVER (PARTITION BY payment_id) AS n_versions
FROM versions
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at DESC, record_id DESC) = 1
UNION ALL BY NAME
SELECT record_id, feed, true AS is_quarantined FROM rejected ANTI JOIN corrections USING (record_id)
