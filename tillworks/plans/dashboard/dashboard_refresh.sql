-- The rows of every widget.
-- uses: kpi_summary, products_by_category, tier_distribution, top_rated_products
-- uses: avg_price_by_category, order_quantities, product_listing
SELECT 'kpi_summary' AS widget, unnest([1, 2, 3, 4])::BIGINT AS position, NULL::BIGINT AS product_id,
       unnest(['Total Products', 'Total Orders', 'Total Users', 'Avg Product Price']) AS label,
       unnest([total_products, total_orders, total_users, avg_price]) AS value
FROM kpi_summary
UNION ALL SELECT 'products_by_category', position, NULL, category, count FROM products_by_category
UNION ALL SELECT 'tier_distribution', position, NULL, tier, count FROM tier_distribution
UNION ALL SELECT 'top_rated_products', position, id, title, rating_rate FROM top_rated_products
UNION ALL SELECT 'avg_price_by_category', position, NULL, category, price FROM avg_price_by_category
UNION ALL SELECT 'order_quantities', position, id, title, quantity FROM order_quantities
UNION ALL SELECT 'product_listing', position, id, title, price FROM product_listing
