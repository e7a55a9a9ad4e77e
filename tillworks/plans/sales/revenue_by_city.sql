-- Users, buyers and sales per city.
-- uses: priced_lines, unique_users
SELECT nullif(lower(regexp_replace(city, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '') AS city,
       count(DISTINCT buyer.id) AS n_users, count(DISTINCT user_id) AS n_buyers,
       count(DISTINCT cart_id) AS n_carts, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue_cents), 0)::BIGINT AS revenue_cents
FROM unique_users AS buyer LEFT JOIN priced_lines ON user_id = buyer.id
GROUP BY 1
