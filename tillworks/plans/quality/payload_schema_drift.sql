-- The keys and JSON types that each feed sends.
-- uses: page_records
WITH fields AS (
    SELECT endpoint, fetched_at, key AS field, arg_max(type, id) AS type
    FROM page_records, json_each(record)
    WHERE endpoint IN ('products', 'carts', 'users')
    GROUP BY page_id, position, endpoint, fetched_at, key
)
SELECT endpoint, field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS n_records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       field IN CASE endpoint
           WHEN 'products' THEN ['id', 'title', 'price', 'description', 'category', 'image', 'rating']
           WHEN 'carts' THEN ['id', 'userId', 'date', 'products', '__v']
           ELSE ['address', 'id', 'email', 'username', 'password', 'name', 'phone', '__v'] END AS declared
FROM fields
GROUP BY ALL
