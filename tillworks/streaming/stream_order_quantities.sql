-- Units and lines of each ordered catalog product.
-- uses: quantity_by_product, clean_products
SELECT product_id, left(title, 30) AS title, quantity, n_lines
FROM quantity_by_product JOIN clean_products ON product_id = id
