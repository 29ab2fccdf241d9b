WITH states AS (
    SELECT account_id, changed_at,
           {is_deleted: op = 'D',
            territory: if(op = 'D', NULL, territory),
            segment: if(op = 'D', NULL, segment)} AS state
    FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY seq DESC) = 1
), starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY changed_at)
)
SELECT account_id, (row_number() OVER timeline)::INTEGER AS version_no,
       state.is_deleted, state.territory, state.segment,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY account_id ORDER BY changed_at)
