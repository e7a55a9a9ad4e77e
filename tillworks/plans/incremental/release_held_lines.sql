-- Every line with whether it had to wait for its product or user, and until when.
-- uses: cart_entries
WITH waits AS (
    SELECT *,
           CASE WHEN product_id IS NOT NULL AND NOT EXISTS (FROM raw_products WHERE id = product_id)
                THEN coalesce((SELECT min(u.fetched_at) FROM product_updates u WHERE id = product_id),
                              'infinity') END AS product_at,
           CASE WHEN user_id IS NOT NULL AND NOT EXISTS (FROM raw_users WHERE id = user_id)
                THEN coalesce((SELECT min(u.fetched_at) FROM user_updates u WHERE id = user_id),
                              'infinity') END AS user_at
    FROM cart_entries JOIN (SELECT seq, fetched_at FROM raw_carts) USING (seq)
    WHERE NOT is_edit
)
SELECT seq, line_no, cart_id, user_id, date, product_id, quantity,
       CASE WHEN greatest(product_at, user_at) IS NULL THEN 'direct'
            WHEN isinf(greatest(product_at, user_at)) THEN 'held' ELSE 'released' END AS status,
       CASE WHEN status = 'released' THEN greatest(product_at, user_at, fetched_at) END AS released_at,
       CASE WHEN isinf(product_at) AND isinf(user_at) THEN 'both'
            WHEN isinf(product_at) THEN 'product' WHEN isinf(user_at) THEN 'user' END AS waiting_for
FROM waits
