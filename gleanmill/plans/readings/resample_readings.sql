WITH points AS (
    SELECT series, ts, arg_max(y, reading_id) AS y
    FROM readings
    WHERE series IS NOT NULL AND ts IS NOT NULL AND isfinite(y)
    GROUP BY series, ts
), grid AS (
    SELECT series,
           unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS grid_ts
    FROM points
    GROUP BY series
)
SELECT grid.series, grid_ts,
       if(a.ts = grid_ts, a.y,
          a.y + (b.y - a.y) * (epoch_us(grid_ts) - epoch_us(a.ts))
                            / (epoch_us(b.ts) - epoch_us(a.ts))
       ) AS y,
       a.ts = grid_ts AS is_observed
FROM grid
ASOF JOIN points AS a ON grid.series = a.series AND grid_ts >= a.ts
ASOF JOIN points AS b ON grid.series = b.series AND grid_ts <= b.ts
