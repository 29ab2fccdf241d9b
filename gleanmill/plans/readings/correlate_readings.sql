SELECT series, count(x) AS n_pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM (
    SELECT series, if(is_pair, x, NULL) AS x, if(is_pair, y, NULL) AS y
    FROM (SELECT *, isfinite(x) AND isfinite(y) AS is_pair FROM readings)
)
GROUP BY series
