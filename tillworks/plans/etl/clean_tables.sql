-- The three clean tables as one.
-- uses: clean_products, clean_carts, clean_users
SELECT 'products' AS table_name, * FROM clean_products
UNION ALL BY NAME SELECT 'carts' AS table_name, * FROM clean_carts
UNION ALL BY NAME SELECT 'users' AS table_name, * FROM clean_users
