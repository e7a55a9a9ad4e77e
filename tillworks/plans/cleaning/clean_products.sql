-- The cleaned first record of each product id.
-- uses: product_records
SELECT * EXCLUDE (seq, fetched_at)
FROM product_records
WHERE fetched_at IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
