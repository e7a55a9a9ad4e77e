-- Each day that a product ended at a new price, with its units before and after.
-- uses: product_price_history, priced_lines
WITH closing AS (
    SELECT id, (valid_from AT TIME ZONE 'UTC')::DATE AS day, arg_max(price, version) AS new_price
    FROM product_price_history
    GROUP BY ALL
), changes AS (
    SELECT *, lag(new_price) OVER (PARTITION BY id ORDER BY day NULLS FIRST) AS old_price
    FROM closing
    QUALIFY old_price <> new_price
), observed AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS seen
    FROM priced_lines
    WHERE day <> '1970-01-01' AND product_id IS NOT NULL AND quantity IS NOT NULL
)
SELECT changes.id AS product_id, changes.day, old_price, new_price,
       coalesce(sum(quantity) FILTER (changes.day - line.day BETWEEN 1 AND 28), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (line.day - changes.day BETWEEN 1 AND 28), 0)::BIGINT AS units_after,
       (SELECT count(*) FROM observed WHERE changes.day - seen BETWEEN 1 AND 28)::INT AS days_before,
       (SELECT count(*) FROM observed WHERE seen - changes.day BETWEEN 1 AND 28)::INT AS days_after
FROM changes LEFT JOIN priced_lines AS line ON line.product_id = changes.id
GROUP BY 1, 2, 3, 4
