-- Earning products by revenue, in three classes.
-- uses: product_sales
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(revenue_cents) OVER best_first AS so_far,
           sum(revenue_cents) OVER () AS whole
    FROM product_sales
    WHERE revenue_cents > 0
    WINDOW best_first AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT product_id, position, revenue_cents, so_far / whole AS cumulative_share,
       CASE WHEN 100 * (so_far - revenue_cents) < 80 * whole THEN 'A'
            WHEN 100 * (so_far - revenue_cents) < 95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
