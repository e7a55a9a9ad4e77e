-- The records that a CSV backup holds.
SELECT 'products' AS entity, seq, id FROM raw_products
UNION ALL SELECT 'carts', seq, id FROM raw_carts
UNION ALL SELECT 'users', seq, id FROM raw_users
