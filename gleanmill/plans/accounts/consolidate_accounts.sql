WITH stacked AS (
    SELECT account_id, name, segment, balance, updated_on, 'accounts' AS source, NULL AS row_id
    FROM accounts
    UNION ALL
    SELECT account_id, name, segment, balance, updated_on, 'extract', row_id
    FROM (${typed_extracts})
    WHERE account_id IS NOT NULL AND len(cast_errors) = 0
)
SELECT * EXCLUDE row_id, count(*) OVER (PARTITION BY account_id) AS n_rows
FROM stacked
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY updated_on DESC NULLS LAST, source, row_id DESC) = 1
