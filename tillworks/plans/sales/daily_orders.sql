-- Sales per day, with a trailing week and a running total.
-- uses: priced_lines
WITH days AS (
    SELECT day, count(DISTINCT cart_id) AS n_carts, count(DISTINCT user_id) AS n_users,
           count(DISTINCT user_id) FILTER (day = first_day) AS new_users,
           coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(revenue_cents), 0)::BIGINT AS revenue_cents
    FROM (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM priced_lines)
    WHERE day IS NOT NULL
    GROUP BY day
)
SELECT *, sum(revenue_cents) OVER (ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS revenue_7d_cents,
       sum(revenue_cents) OVER (ORDER BY day)::BIGINT AS revenue_to_date_cents
FROM days
