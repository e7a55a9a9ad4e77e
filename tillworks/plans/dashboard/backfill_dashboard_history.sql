-- The headline figures after each day with a fetch, from all that was fetched up to then.
-- uses: product_records, cart_records
WITH fetch_days AS (
    SELECT DISTINCT (fetched_at AT TIME ZONE 'UTC')::DATE AS day
    FROM (SELECT fetched_at FROM cart_records UNION ALL SELECT fetched_at FROM product_updates
          UNION ALL SELECT fetched_at FROM user_updates)
), day_ends AS (
    SELECT day, (day + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS ends FROM fetch_days
), products_then AS (
    SELECT day, count(*) AS n, avg(price) AS avg_price
    FROM (SELECT day, price FROM day_ends JOIN product_records
          ON coalesce(fetched_at, '-infinity') < ends AND id IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY day, id
              ORDER BY fetched_at DESC NULLS LAST, CASE WHEN fetched_at IS NULL THEN seq END,
                       seq DESC) = 1)
    GROUP BY day
), lines_then AS (
    SELECT day, sum(size)::BIGINT AS n
    FROM (SELECT day, len(products) AS size FROM day_ends JOIN cart_records
          ON fetched_at < ends AND cart_id IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY day, cart_id
              ORDER BY version DESC NULLS LAST, fetched_at DESC, is_edit DESC, seq DESC) = 1)
    GROUP BY day
), users_then AS (
    SELECT day, count(DISTINCT id) AS n
    FROM day_ends JOIN (SELECT id FROM raw_users UNION ALL BY NAME
                        SELECT id, fetched_at FROM user_updates)
    ON coalesce(fetched_at, '-infinity') < ends
    GROUP BY day
)
SELECT day, coalesce(products_then.n, 0) AS total_products,
       coalesce(lines_then.n, 0) AS total_orders, coalesce(users_then.n, 0) AS total_users, avg_price
FROM fetch_days LEFT JOIN products_then USING (day) LEFT JOIN lines_then USING (day)
LEFT JOIN users_then USING (day)
