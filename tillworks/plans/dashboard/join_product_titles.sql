-- Units and full title of each ordered catalog product.
-- uses: quantity_by_product, clean_products
SELECT product_id, quantity, id, title
FROM quantity_by_product JOIN clean_products ON product_id = id
