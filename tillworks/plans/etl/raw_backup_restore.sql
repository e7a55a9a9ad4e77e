-- What a CSV backup restores of each raw record.
SELECT 'products' AS entity, seq, id, nullif(description, '') AS text_value,
       NULL::VARCHAR AS nested_text, CASE WHEN NOT isnan(rating.rate) THEN rating.rate END AS nested_number
FROM raw_products
UNION ALL
SELECT 'carts', seq, id, nullif(date, ''),
       CASE WHEN products IS NOT NULL
            THEN coalesce(array_to_string([entry.productId FOR entry IN products], ','), '') END,
       len(products)
FROM raw_carts
UNION ALL
SELECT 'users', seq, id, nullif(email, ''), address.street, address.number FROM raw_users
