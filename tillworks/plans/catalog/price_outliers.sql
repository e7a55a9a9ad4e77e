-- Prices far outside their category's quartiles.
-- uses: clean_products
WITH priced AS (
    SELECT id, category, round(price * 100)::BIGINT AS price_cents
    FROM clean_products
    WHERE id IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
), ranged AS (
    SELECT *, quantile_cont(price_cents, 0.25) OVER (PARTITION BY category) AS q1_cents,
           quantile_cont(price_cents, 0.75) OVER (PARTITION BY category) AS q3_cents
    FROM priced
)
SELECT *, CASE WHEN price_cents > 4 * q3_cents THEN 'high' WHEN price_cents < q1_cents / 4 THEN 'low' END AS side
FROM ranged
WHERE side IS NOT NULL
