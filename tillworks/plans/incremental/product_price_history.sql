-- Each product's prices as periods of validity.
-- uses: product_records
WITH observed AS (
    FROM product_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, fetched_at ORDER BY CASE WHEN fetched_at IS NULL THEN seq END, seq DESC) = 1
), runs AS (
    FROM observed
    WHERE price IS NOT NULL
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY id ORDER BY fetched_at NULLS FIRST)
)
SELECT id, row_number() OVER in_time AS version, price, price_tier, fetched_at AS valid_from,
       lead(fetched_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM runs
WINDOW in_time AS (PARTITION BY id ORDER BY fetched_at NULLS FIRST)
