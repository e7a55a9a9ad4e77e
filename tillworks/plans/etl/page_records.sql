-- Each object of each usable page.
-- uses: usable_pages
SELECT page_id, endpoint, fetched_at,
       generate_subscripts(objects, 1) AS position, unnest(objects) AS record
FROM usable_pages
