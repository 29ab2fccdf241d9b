WITH states AS (
    SELECT account_id, TIMESTAMP '0001-01-01' AS valid_from,
           {account_state: 'active', territory: territory, segment: segment} AS state
    FROM accounts
    UNION ALL
    SELECT account_id, valid_from,
           {account_state: if(is_deleted, 'deleted', 'active'),
            territory: territory, segment: segment}
    FROM (${accounts.build_account_history})
), versions AS (
    SELECT *, row_number() OVER () AS version FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY valid_from)
), periods AS (
    SELECT *, lead(valid_from, 1, 'infinity') OVER (PARTITION BY account_id ORDER BY valid_from)
               AS valid_to
    FROM versions
)
SELECT date_trunc('month', placed_at)::DATE AS order_month,
       coalesce(state.account_state, 'unknown') AS account_state,
       state.territory, state.segment, currency, count(*) AS n_lines,
       count(DISTINCT version) AS n_versions, sum(quantity * unit_price)::DOUBLE AS revenue
FROM (${orders.distinct_lines}) AS facts
LEFT JOIN periods
    ON facts.account_id = periods.account_id AND valid_from <= placed_at AND placed_at < valid_to
GROUP BY ALL
