-- Typed cart entries of the usable pages; a cart without entries has entry_no 0.
-- uses: page_records
WITH carts AS (
    SELECT *, CASE WHEN json_type(record, '$.products') = 'ARRAY'
                   THEN json_extract(record, '$.products[*]') END AS entries
    FROM page_records
    WHERE endpoint = 'carts'
), numbered AS (
    SELECT *, unnest(CASE WHEN len(entries) > 0 THEN generate_series(1, len(entries)) ELSE [0] END) AS entry_no
    FROM carts
)
SELECT page_id, position, entry_no, try_cast(record ->> 'id' AS BIGINT) AS id,
       try_cast(record ->> 'userId' AS BIGINT) AS user_id, record ->> 'date' AS date,
       try_cast(record ->> '__v' AS BIGINT) AS version, len(entries) AS n_entries,
       try_cast(entries[entry_no] ->> 'productId' AS BIGINT) AS product_id,
       try_cast(entries[entry_no] ->> 'quantity' AS DOUBLE) AS quantity
FROM numbered
