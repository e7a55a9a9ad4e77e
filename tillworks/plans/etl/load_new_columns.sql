-- How full each undeclared product or user field is in the stored tables.
-- uses: page_records
WITH stored AS (
    SELECT endpoint, record FROM page_records
    QUALIFY endpoint = 'users' OR (endpoint = 'products' AND row_number() OVER (
        PARTITION BY endpoint, try_cast(record ->> 'id' AS BIGINT) ORDER BY page_id, position) = 1)
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(record))) AS column_name
    FROM (SELECT *, count(*) OVER (PARTITION BY endpoint) AS n_rows FROM stored)
)
SELECT endpoint AS table_name, column_name, count(*) AS n_filled, n_rows
FROM fields
WHERE json_type(record, '/' || column_name) <> 'NULL'
  AND lower(column_name) NOT IN CASE endpoint
      WHEN 'products' THEN ['id', 'title', 'price', 'description', 'category', 'image', 'rating',
                            'rating_rate', 'rating_count', 'price_tier', 'high_rated', 'loaded_at']
      ELSE ['address', 'id', 'email', 'username', 'password', 'name', 'phone', '__v',
            'full_name', 'city', 'zipcode', 'loaded_at'] END
GROUP BY ALL
