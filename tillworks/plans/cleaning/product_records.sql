-- Every product record, cleaned. Those of the first pull have no fetched_at.
WITH tidied AS (
    SELECT seq, fetched_at, id,
           regexp_replace(title, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS title,
           CASE WHEN isfinite(price) THEN round_even(price * 100, 0) / 100 END AS price,
           description,
           lower(regexp_replace(category, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS category,
           image,
           CASE WHEN isfinite(rating.rate) THEN rating.rate END AS rating_rate,
           rating.count AS rating_count
    FROM (FROM raw_products UNION ALL BY NAME FROM product_updates)
)
SELECT *,
       CASE WHEN price <= 0 THEN NULL
            WHEN price <= 20 THEN 'Budget'
            WHEN price <= 50 THEN 'Mid'
            WHEN price <= 100 THEN 'Premium'
            WHEN price <= 999 THEN 'Luxury' END AS price_tier,
       coalesce(rating_rate >= 4, false) AS high_rated
FROM tidied
