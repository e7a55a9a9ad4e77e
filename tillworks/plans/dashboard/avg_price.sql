-- The mean price of the catalog.
-- uses: clean_products
SELECT avg(price) AS avg_price FROM clean_products
