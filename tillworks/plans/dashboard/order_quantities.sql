-- The best-seller chart.
-- uses: sort_by_quantity
SELECT * REPLACE (left(title, 30) AS title) FROM sort_by_quantity
