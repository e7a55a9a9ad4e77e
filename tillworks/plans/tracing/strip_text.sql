-- Each title with and without its padding.
-- uses: product_records
SELECT seq, raw_products.title, product_records.title AS stripped
FROM raw_products JOIN product_records USING (seq)
WHERE fetched_at IS NULL
