-- Buyers, repeat buyers and the median days between orders of each product.
-- uses: priced_lines
WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY user_id, product_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT user_id, product_id, day FROM priced_lines)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL
)
SELECT product_id, count(DISTINCT user_id) AS n_buyers,
       count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS n_repeat_buyers,
       count(gap) AS n_gaps, median(gap) AS median_gap_days
FROM gaps
GROUP BY product_id
