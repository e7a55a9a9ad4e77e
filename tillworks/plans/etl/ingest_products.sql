-- Typed product records of the usable pages.
-- uses: page_records
SELECT page_id, position, try_cast(record ->> 'id' AS BIGINT) AS id, record ->> 'title' AS title,
       try_cast(record ->> 'price' AS DOUBLE) AS price, record ->> 'description' AS description,
       record ->> 'category' AS category, record ->> 'image' AS image,
       try_cast(record ->> '$.rating.rate' AS DOUBLE) AS rating_rate,
       try_cast(record ->> '$.rating.count' AS BIGINT) AS rating_count
FROM page_records
WHERE endpoint = 'products'
