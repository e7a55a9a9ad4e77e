-- The products that the latest updates add or change.
-- uses: upsert_products, clean_products
SELECT id, CASE action WHEN 'inserted' THEN 'added' ELSE 'changed' END AS change_type,
       CASE action WHEN 'updated' THEN concat_ws(',',
           CASE WHEN was.title IS DISTINCT FROM now.title THEN 'title' END,
           CASE WHEN was.price IS DISTINCT FROM now.price THEN 'price' END,
           CASE WHEN was.description IS DISTINCT FROM now.description THEN 'description' END,
           CASE WHEN was.category IS DISTINCT FROM now.category THEN 'category' END,
           CASE WHEN was.image IS DISTINCT FROM now.image THEN 'image' END,
           CASE WHEN was.rating_rate IS DISTINCT FROM now.rating_rate THEN 'rating_rate' END,
           CASE WHEN was.rating_count IS DISTINCT FROM now.rating_count THEN 'rating_count' END
       ) END AS changed_fields,
       was.price AS old_price, now.price AS new_price, was.price_tier AS old_tier, now.price_tier AS new_tier
FROM upsert_products AS now LEFT JOIN clean_products AS was USING (id)
WHERE action = 'inserted' OR changed_fields <> ''
