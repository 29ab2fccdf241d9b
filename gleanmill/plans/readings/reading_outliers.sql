SELECT reading_id, series, y,
       quantile_cont(y, 0.25) OVER (PARTITION BY series) AS q1,
       quantile_cont(y, 0.75) OVER (PARTITION BY series) AS q3,
       CASE WHEN y < q1 - 1.5 * (q3 - q1) - 1e-6 THEN 'low'
            WHEN y > q3 + 1.5 * (q3 - q1) + 1e-6 THEN 'high' END AS side
FROM readings
WHERE isfinite(y)
QUALIFY side IS NOT NULL
