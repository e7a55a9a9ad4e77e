-- The best-seller list with full titles.
-- uses: join_product_titles
SELECT row_number() OVER (ORDER BY quantity DESC, product_id) AS position, *
FROM join_product_titles
