-- Products without a line in the last 90 days.
-- uses: clean_products, clean_carts
SELECT id, title, category, price, count(product_id) AS n_lines, n_lines = 0 AS never_ordered,
       max(date) AS last_ordered
FROM clean_products LEFT JOIN clean_carts ON product_id = id
WHERE id IS NOT NULL
GROUP BY id, title, category, price
HAVING count(*) FILTER (
    (date AT TIME ZONE 'UTC')::DATE > (SELECT (max(date) AT TIME ZONE 'UTC')::DATE - 90 FROM clean_carts)) = 0
