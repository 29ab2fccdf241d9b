SELECT url, offer_no, fetched_at, sku, product_name, price, products.sku IS NOT NULL AS in_catalog
FROM (${page_offers}) LEFT JOIN products USING (sku)
WHERE is_current
