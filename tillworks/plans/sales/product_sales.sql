-- Units and revenue of each ordered catalog product.
-- uses: priced_lines
SELECT product_id, category, title, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue_cents), 0)::BIGINT AS revenue_cents
FROM priced_lines
WHERE id IS NOT NULL
GROUP BY ALL
