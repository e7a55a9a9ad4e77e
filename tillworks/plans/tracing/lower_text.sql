-- Each category as spelled and as filed.
-- uses: product_records
SELECT seq, raw_products.category, product_records.category AS filed_under
FROM raw_products JOIN product_records USING (seq)
WHERE fetched_at IS NULL
