WITH visits AS (
    SELECT DISTINCT account_id, date_trunc('week', ts)::DATE AS monday,
           min(monday) OVER (PARTITION BY account_id) AS cohort_week
    FROM activity_log
    WHERE account_id IS NOT NULL AND ts IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT account_id) AS cohort_size,
           unnest(generate_series(
               0, ((SELECT max(monday) FROM visits) - cohort_week) // 7))::INTEGER AS week_no
    FROM visits
    GROUP BY cohort_week
)
SELECT c.cohort_week, week_no, cohort_size, count(account_id) AS n_active,
       n_active / cohort_size AS retention
FROM cohorts AS c
LEFT JOIN visits AS v ON v.cohort_week = c.cohort_week AND monday = c.cohort_week + 7 * week_no
GROUP BY 1, 2, 3
