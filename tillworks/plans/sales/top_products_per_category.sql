-- The five products that earn most in each category.
-- uses: product_sales
SELECT category, row_number() OVER (PARTITION BY category ORDER BY revenue_cents DESC, product_id) AS position,
       product_id, title, units, revenue_cents,
       revenue_cents / nullif(sum(revenue_cents) OVER (PARTITION BY category), 0) AS revenue_share
FROM product_sales
WHERE category IS NOT NULL
QUALIFY position <= 5
