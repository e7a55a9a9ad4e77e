-- What the raw snapshots keep of each record.
-- uses: ingest_products, ingest_carts, ingest_users
SELECT 'products' AS entity, page_id, position, id,
       nullif(description, '') AS text_value, rating_count AS nested_value
FROM ingest_products
UNION ALL
SELECT 'carts', page_id, position, id, nullif(date, ''), n_entries FROM ingest_carts WHERE entry_no <= 1
UNION ALL
SELECT 'users', page_id, position, id, nullif(email, ''), number FROM ingest_users
