WITH texts AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_id,
           regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT DISTINCT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), runs AS (
    SELECT is_item, id, row_id,
           concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward,
                     lead(word, 3) OVER onward, lead(word, 4) OVER onward) AS shingle
    FROM (SELECT is_item, id, row_id, unnest(words) AS word, unnest(range(len(words))) AS place
          FROM texts)
    WINDOW onward AS (PARTITION BY row_id ORDER BY place)
    QUALIFY place = 0 OR lead(word, 4) OVER onward IS NOT NULL
), sets AS MATERIALIZED (
    SELECT is_item, id, row_id, list_sort(list(DISTINCT shingle)) AS shingles FROM runs GROUP BY ALL
), items AS (
    SELECT min(id) AS item_id, min(row_id) AS item_row, count(*) AS n_equal_items, shingles
    FROM sets WHERE is_item GROUP BY shingles
)
SELECT doc_id, item_id, n_equal_items, n_shingles, count(*) AS n_shared,
       count(*) / n_shingles AS containment
FROM (SELECT id AS doc_id, row_id, unnest(shingles) AS shingle FROM sets WHERE NOT is_item)
JOIN (SELECT *, len(shingles) AS n_shingles, unnest(shingles) AS shingle FROM items) USING (shingle)
GROUP BY row_id, doc_id, item_row, item_id, n_equal_items, n_shingles
HAVING containment >= 0.8
