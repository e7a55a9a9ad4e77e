-- Each user's carts in sessions with gaps of at most 30 minutes.
-- uses: cart_records
WITH marked AS (
    SELECT *, date > lag(date) OVER (PARTITION BY user_id ORDER BY date) + INTERVAL 30 MINUTES AS opens
    FROM cart_records
    WHERE NOT is_edit AND user_id IS NOT NULL AND date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY date) AS session FROM marked
)
SELECT user_id, min(date) AS session_start, max(date) AS session_end, count(*) AS n_rows,
       coalesce(sum(len(products)), 0)::BIGINT AS n_lines
FROM numbered
GROUP BY user_id, session
