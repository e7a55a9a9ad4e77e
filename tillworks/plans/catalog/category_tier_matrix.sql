-- Categories by price tiers.
-- uses: clean_products
SELECT category,
       count(*) FILTER (price_tier = 'Budget') AS budget, count(*) FILTER (price_tier = 'Mid') AS mid,
       count(*) FILTER (price_tier = 'Premium') AS premium, count(*) FILTER (price_tier = 'Luxury') AS luxury,
       count(*) - count(price_tier) AS no_tier, count(*) AS n_products,
       avg(high_rated::INT) AS high_rated_share, avg(rating_rate) AS avg_rating
FROM clean_products
GROUP BY category
