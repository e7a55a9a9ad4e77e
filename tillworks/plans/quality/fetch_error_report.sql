-- Pages and records by endpoint, day and outcome.
-- uses: usable_pages
WITH outcomes AS (
    SELECT page.endpoint, (page.fetched_at AT TIME ZONE 'UTC')::DATE AS day, len(objects) AS size,
           CASE WHEN size = 0 THEN 'empty'
                WHEN size > 0 AND page_id > min(page_id) OVER (PARTITION BY page.endpoint, page.body) THEN 'repeat'
                WHEN size > 0 THEN 'ok'
                WHEN status IS NULL THEN 'no_response'
                WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error'
                ELSE 'unreadable' END AS outcome
    FROM api_pages AS page LEFT JOIN usable_pages USING (page_id)
)
SELECT endpoint, day, outcome, count(*) AS n_pages, coalesce(sum(size), 0)::BIGINT AS n_records
FROM outcomes
GROUP BY ALL
