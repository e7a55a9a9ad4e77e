-- The pages whose body is a complete JSON array of objects, with those objects.
WITH arrays AS MATERIALIZED (
    SELECT page_id, endpoint, fetched_at, body,
           CASE WHEN NOT json_valid(body) THEN NULL
                WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS objects
    FROM api_pages
)
SELECT * FROM arrays
WHERE len(list_filter(objects, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0
