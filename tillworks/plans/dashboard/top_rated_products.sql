-- The ten best-rated products.
-- uses: clean_products
SELECT row_number() OVER (ORDER BY rating_rate DESC NULLS LAST, id NULLS LAST) AS position,
       id, left(title, 30) || '...' AS title, rating_rate, price, category
FROM clean_products
QUALIFY position <= 10
