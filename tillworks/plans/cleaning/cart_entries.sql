-- One typed line for each list entry of every cart and cart edit.
-- uses: cart_records
SELECT * EXCLUDE (entry), entry.productId AS product_id,
       try_cast(trunc(entry.quantity) AS BIGINT) AS quantity
FROM (
    SELECT is_edit, seq, cart_id, version, user_id, date,
           generate_subscripts(products, 1) AS line_no, unnest(products) AS entry
    FROM cart_records
)
