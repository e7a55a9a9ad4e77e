-- The headline figures.
-- uses: table_counts, avg_price
SELECT *, printf('$%.2f', avg_price) AS avg_product_price
FROM (SELECT *, (FROM avg_price) AS avg_price FROM table_counts)
