-- The catalog with missing prices and ratings filled by lower medians.
-- uses: clean_products
WITH filled AS (
    SELECT id, category, price IS NULL AS no_price, rating_rate IS NULL AS no_rating,
           coalesce(price,
                    CASE WHEN category IS NOT NULL THEN quantile_disc(price, 0.5) OVER (PARTITION BY category) END,
                    quantile_disc(price, 0.5) OVER ()) AS price,
           coalesce(rating_rate,
                    CASE WHEN category IS NOT NULL THEN quantile_disc(rating_rate, 0.5) OVER (PARTITION BY category) END,
                    quantile_disc(rating_rate, 0.5) OVER ()) AS rating_rate
    FROM clean_products
)
SELECT id, category, price, rating_rate,
       CASE WHEN price <= 0 THEN NULL WHEN price <= 20 THEN 'Budget' WHEN price <= 50 THEN 'Mid'
            WHEN price <= 100 THEN 'Premium' WHEN price <= 999 THEN 'Luxury' END AS price_tier,
       coalesce(rating_rate >= 4, false) AS high_rated,
       no_price AND price IS NOT NULL AS price_filled, no_rating AND rating_rate IS NOT NULL AS rating_filled
FROM filled
