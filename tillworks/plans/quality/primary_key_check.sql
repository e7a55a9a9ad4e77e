-- Null and repeated product and user ids.
WITH per_id AS (
    SELECT 'products' AS table_name, id, count(*) AS n_rows,
           count(DISTINCT (title, price, description, category, image, rating)) AS n_variants,
           min(seq) AS first_seq, max(seq) AS last_seq
    FROM raw_products GROUP BY id
    UNION ALL
    SELECT 'users', id, count(*), count(DISTINCT (address, email, username, password, name, phone, __v)),
           min(seq), max(seq)
    FROM raw_users GROUP BY id
)
SELECT table_name, id,
       CASE WHEN id IS NULL THEN 'null_id' WHEN n_variants = 1 THEN 'repeat' ELSE 'conflict' END AS problem,
       n_rows, n_variants, first_seq, last_seq
FROM per_id
WHERE id IS NULL OR n_rows > 1
