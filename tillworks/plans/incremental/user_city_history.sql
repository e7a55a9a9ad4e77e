-- Each user's cities as periods of validity.
-- uses: user_records
WITH observed AS (
    SELECT id, fetched_at,
           lower(regexp_replace(city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS city
    FROM user_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, fetched_at ORDER BY CASE WHEN fetched_at IS NULL THEN seq END, seq DESC) = 1
), runs AS (
    FROM observed
    WHERE city <> ''
    QUALIFY city IS DISTINCT FROM lag(city) OVER (PARTITION BY id ORDER BY fetched_at NULLS FIRST)
)
SELECT id, row_number() OVER in_time AS version, city, fetched_at AS valid_from,
       lead(fetched_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM runs
WINDOW in_time AS (PARTITION BY id ORDER BY fetched_at NULLS FIRST)
