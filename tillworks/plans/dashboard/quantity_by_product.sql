-- Units, lines and carts for every product id in carts.
-- uses: clean_carts
SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       count(*) AS n_lines, count(DISTINCT cart_id) AS n_carts
FROM clean_carts
WHERE product_id IS NOT NULL
GROUP BY product_id
