WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY route, payment_id ORDER BY received_at, record_id) AS nth
    FROM (${payment_records})
)
SELECT feed, received_at::DATE AS received_on, count(*) AS n_records,
       count(*) FILTER (route = 'malformed') AS n_malformed,
       count(*) FILTER (route = 'incomplete') AS n_incomplete,
       count(*) FILTER (route = 'accepted' AND nth > 1) AS n_repeated,
       count(*) FILTER (route = 'accepted' AND nth = 1) AS n_new,
       (n_malformed + n_incomplete) / n_records AS bad_share
FROM numbered
GROUP BY 1, 2
