-- What the cart edits did to each product in carts that were already known.
-- uses: versioned_lines
WITH per_cart AS (
    SELECT product_id, sum(coalesce(quantity, 0)) FILTER (at_start) AS had,
           sum(coalesce(quantity, 0)) FILTER (at_end) AS has
    FROM versioned_lines
    WHERE product_id IS NOT NULL AND cart_id IN (SELECT id FROM raw_carts)
    GROUP BY cart_id, product_id
)
SELECT product_id, count(*) - count(had) AS taken_in, count(*) - count(has) AS taken_out,
       count(*) FILTER (has > had) AS raised, count(*) FILTER (has < had) AS lowered,
       sum(coalesce(has, 0) - coalesce(had, 0))::BIGINT AS net_units
FROM per_cart
WHERE had IS DISTINCT FROM has
GROUP BY product_id
