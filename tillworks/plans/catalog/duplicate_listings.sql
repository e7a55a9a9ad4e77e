-- Products that share a category and title with another id.
-- uses: clean_products
SELECT id, min(id) OVER listing AS kept_id, count(*) OVER listing AS n_listings,
       price, min(price) OVER listing AS lowest_price
FROM clean_products
WHERE id IS NOT NULL AND title <> ''
WINDOW listing AS (PARTITION BY category, regexp_replace(lower(title), '[\pZ\t-\r\x85]+', ' ', 'g'))
QUALIFY n_listings > 1
