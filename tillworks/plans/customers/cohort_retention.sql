-- Buyers of each first-order month who order in later months.
-- uses: priced_lines
WITH placed AS (
    SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort
    FROM priced_lines
    WHERE user_id IS NOT NULL AND month IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY cohort
)
SELECT cohort, date_diff('month', cohort, month)::INT AS month_offset, count(DISTINCT user_id) AS n_users,
       cohort_size, n_users / cohort_size AS retention
FROM placed JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
