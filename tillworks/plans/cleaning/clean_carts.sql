-- One typed line for each entry of each cart.
-- uses: cart_entries
SELECT cart_id, user_id, date, product_id, quantity FROM cart_entries WHERE NOT is_edit
