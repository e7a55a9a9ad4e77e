-- Sales by category, price tier and month, with all subtotals.
-- uses: priced_lines
SELECT grouping(category, price_tier, month)::INT AS level, category, price_tier, month,
       count(*) AS n_lines, count(DISTINCT cart_id) AS n_carts,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(revenue_cents), 0)::BIGINT AS revenue_cents
FROM priced_lines
GROUP BY CUBE (category, price_tier, month)
HAVING count(*) > 0
