-- Mean units by rating, and the rank correlation of the two, per category.
-- uses: clean_products, quantity_by_product
WITH rated AS (
    SELECT category, rating_rate, high_rated, coalesce(quantity, 0) AS units
    FROM clean_products LEFT JOIN quantity_by_product ON product_id = id
    WHERE id IS NOT NULL AND category IS NOT NULL AND rating_rate IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER by_rating + count(*) OVER by_rating AS x, rank() OVER by_units + count(*) OVER by_units AS y
    FROM rated
    WINDOW by_rating AS (PARTITION BY category ORDER BY rating_rate), by_units AS (PARTITION BY category ORDER BY units)
)
SELECT category, count(*) AS n_products, avg(units) FILTER (high_rated) AS avg_units_high_rated,
       avg(units) FILTER (NOT high_rated) AS avg_units_other,
       CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL
            WHEN abs(corr(x, y)) <= 1e-9 THEN 0 ELSE corr(x, y) END AS rank_correlation
FROM ranked
GROUP BY category
