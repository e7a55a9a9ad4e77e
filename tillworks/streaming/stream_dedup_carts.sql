-- The lines of each distinct cart record.
-- uses: cart_entries
SELECT cart_id, version, line_no, user_id, date, product_id, quantity
FROM cart_entries
WHERE NOT is_edit AND seq IN (SELECT min(seq) FROM raw_carts GROUP BY id, userId, date, products, __v)
