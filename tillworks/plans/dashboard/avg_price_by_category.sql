-- The mean price in each category.
-- uses: clean_products
SELECT row_number() OVER (ORDER BY category) AS position, category, avg(price) AS price
FROM clean_products
WHERE category IS NOT NULL
GROUP BY category
