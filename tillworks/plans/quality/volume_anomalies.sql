-- Days with over twice or under half their usual lines.
-- uses: priced_lines
WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM priced_lines
), days AS (
    SELECT calendar.day, count(date) AS n_lines FROM calendar LEFT JOIN priced_lines USING (day) GROUP BY 1
)
SELECT *, list_median([lag(n_lines, 7, 0) OVER by_day, lag(n_lines, 14, 0) OVER by_day,
                       lag(n_lines, 21, 0) OVER by_day, lag(n_lines, 28, 0) OVER by_day]) AS usual_lines,
       CASE WHEN n_lines > 2 * usual_lines THEN 'high' WHEN n_lines < usual_lines / 2 THEN 'low' END AS side
FROM days
WINDOW by_day AS (ORDER BY day)
QUALIFY usual_lines >= 5 AND side IS NOT NULL
