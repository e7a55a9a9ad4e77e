-- The distinct products of each cart id.
-- uses: clean_carts
SELECT DISTINCT cart_id, product_id FROM clean_carts WHERE cart_id IS NOT NULL AND product_id IS NOT NULL
