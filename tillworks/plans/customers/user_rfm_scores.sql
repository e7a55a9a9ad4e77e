-- Each buyer's recency, frequency and spend, scored from 1 to 5.
-- uses: priced_lines
WITH buyers AS (
    SELECT user_id, max(max(day)) OVER () - max(day) AS recency_days, count(DISTINCT cart_id) AS n_carts,
           coalesce(sum(revenue_cents), 0)::BIGINT AS revenue_cents
    FROM priced_lines
    WHERE user_id IS NOT NULL AND day IS NOT NULL
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_carts) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
