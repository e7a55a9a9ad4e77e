-- The tier of each rounded price.
-- uses: product_records
SELECT seq, price AS rounded, price_tier FROM product_records WHERE fetched_at IS NULL
