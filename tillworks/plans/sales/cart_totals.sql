-- The size and value of each order.
-- uses: priced_lines
SELECT cart_id, min(user_id) AS user_id, min(date) AS date, count(*) AS n_lines,
       count(DISTINCT product_id) AS n_products, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue_cents), 0)::BIGINT AS revenue_cents, count(*) - count(price) AS unpriced_lines
FROM priced_lines
WHERE cart_id IS NOT NULL
GROUP BY cart_id
