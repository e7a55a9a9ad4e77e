-- Products in each price tier.
-- uses: clean_products
SELECT row_number() OVER (ORDER BY count(*) DESC, price_tier) AS position,
       price_tier AS tier, count(*) AS count
FROM clean_products
WHERE price_tier IS NOT NULL
GROUP BY price_tier
