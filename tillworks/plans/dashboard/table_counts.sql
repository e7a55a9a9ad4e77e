-- The number of rows in each clean table.
-- uses: clean_products, clean_carts
SELECT (SELECT count(*) FROM clean_products) AS total_products,
       (SELECT count(*) FROM clean_carts) AS total_orders,
       (SELECT count(*) FROM raw_users) AS total_users
