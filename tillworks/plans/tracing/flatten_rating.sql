-- The rate and count of each product record.
-- uses: product_records
SELECT seq, id, rating_rate, rating_count FROM product_records WHERE fetched_at IS NULL
