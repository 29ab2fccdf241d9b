SELECT sku, list_price, count(price) AS n_offers, min(price) AS min_price,
       median(price::DOUBLE) AS median_price, first(url ORDER BY price, url) AS cheapest_url,
       list_price::DOUBLE / nullif(median_price, 0) AS price_ratio
FROM products
LEFT JOIN (SELECT * FROM (${page_offers}) WHERE is_current AND price IS NOT NULL) USING (sku)
GROUP BY sku, list_price
