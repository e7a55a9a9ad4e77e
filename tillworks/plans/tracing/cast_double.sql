-- Each price text and its number.
SELECT seq, price,
       CASE WHEN regexp_full_match(price, '[-+.0-9eE]+') THEN try_cast(price AS DOUBLE) END AS number
FROM snapshot_products
