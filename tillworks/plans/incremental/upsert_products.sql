-- The products table after its updates.
-- uses: product_records
SELECT * EXCLUDE (seq, fetched_at), fetched_at AS updated_at,
       CASE WHEN fetched_at IS NULL THEN 'kept'
            WHEN bool_or(fetched_at IS NULL) OVER (PARTITION BY id) THEN 'updated'
            ELSE 'inserted' END AS action
FROM product_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY fetched_at DESC NULLS LAST, CASE WHEN fetched_at IS NULL THEN seq END, seq DESC) = 1
