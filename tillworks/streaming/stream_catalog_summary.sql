-- Product counts and mean prices per category after the updates.
-- uses: upsert_products
SELECT category, count(*) AS n_products, count(*) FILTER (high_rated) AS n_high_rated, avg(price) AS avg_price
FROM upsert_products
WHERE category IS NOT NULL
GROUP BY category
