-- The catalog from dearest to cheapest.
-- uses: clean_products
SELECT row_number() OVER (ORDER BY price DESC NULLS LAST, id NULLS LAST) AS position,
       id, title, category, price, price_tier, rating_rate, high_rated
FROM clean_products
