-- Rows of each entity at each stage of a refresh.
-- uses: ingest_products, ingest_carts, ingest_users
WITH counts AS (
    SELECT 'products' AS entity, count(*) AS records, count(DISTINCT [id]) AS cleaned FROM ingest_products
    UNION ALL SELECT 'carts', count(*) FILTER (entry_no <= 1), count(*) FILTER (entry_no > 0) FROM ingest_carts
    UNION ALL SELECT 'users', count(*), count(*) FROM ingest_users
)
SELECT unnest(['extracted', 'transformed', 'loaded']) AS stage, entity,
       unnest([records, cleaned, cleaned]) AS n_rows
FROM counts
