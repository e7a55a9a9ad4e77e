-- The cleaned first record of each user id.
-- uses: user_records
SELECT * EXCLUDE (seq, fetched_at)
FROM user_records
WHERE fetched_at IS NULL AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
