-- Product and user ids that lines name but the feeds lack.
-- uses: clean_carts
SELECT kind, missing_id, count(*) AS n_lines, count(DISTINCT cart_id) AS n_carts,
       coalesce(sum(quantity), 0)::BIGINT AS units, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT 'product' AS kind, product_id AS missing_id, * FROM clean_carts ANTI JOIN raw_products ON product_id = id
    UNION ALL
    SELECT 'user', user_id, * FROM clean_carts ANTI JOIN raw_users ON user_id = id
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
