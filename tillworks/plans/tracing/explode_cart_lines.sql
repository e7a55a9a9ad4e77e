-- The record and entry of each line.
-- uses: cart_entries
SELECT seq, line_no, cart_id, product_id, quantity FROM cart_entries WHERE NOT is_edit
