-- The ids of each cart record.
SELECT seq, id AS cart_id, userId AS user_id FROM raw_carts
