SELECT sku,
       (sum(quantity) FILTER (placed_in = '2024-01'))::BIGINT AS m2024_01,
       (sum(quantity) FILTER (placed_in = '2024-02'))::BIGINT AS m2024_02,
       (sum(quantity) FILTER (placed_in = '2024-03'))::BIGINT AS m2024_03,
       (sum(quantity) FILTER (placed_in = '2024-04'))::BIGINT AS m2024_04,
       (sum(quantity) FILTER (placed_in = '2024-05'))::BIGINT AS m2024_05,
       (sum(quantity) FILTER (placed_in = '2024-06'))::BIGINT AS m2024_06
FROM (SELECT *, strftime(placed_at, '%Y-%m') AS placed_in FROM (${distinct_lines}))
GROUP BY sku
