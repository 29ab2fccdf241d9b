WITH texts AS (
    SELECT row_id,
           if(upper(trim(COLUMNS(* EXCLUDE row_id), ' ')) IN ('', 'N/A', 'NULL'),
              NULL, trim(COLUMNS(* EXCLUDE row_id), ' '))
    FROM account_extracts
), typed AS (
    SELECT *,
           if(regexp_full_match(id, '[0-9]{1,18}'), TRY_CAST(id AS BIGINT), NULL) AS account_id,
           if(regexp_full_match(balance, '-?[0-9]{1,10}([.,][0-9]{1,2})?'),
              TRY_CAST(replace(balance, ',', '.') AS DECIMAL(12, 2)), NULL) AS amount,
           CASE WHEN regexp_full_match(updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(updated, '%Y-%m-%d')
                WHEN regexp_full_match(updated, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                THEN try_strptime(updated, '%d.%m.%Y') END::DATE AS updated_on
    FROM texts AS t (row_id, id, name, segment, balance, updated)
)
SELECT row_id, account_id, name, segment, amount AS balance, updated_on,
       list_filter([if(id IS NOT NULL AND account_id IS NULL, 'account_id', NULL),
                    if(typed.balance IS NOT NULL AND amount IS NULL, 'balance', NULL),
                    if(updated IS NOT NULL AND updated_on IS NULL, 'updated_on', NULL)],
                   lambda failed: failed IS NOT NULL) AS cast_errors
FROM typed
