-- Each rate and whether it is high.
SELECT seq, rating.rate, coalesce(isfinite(rating.rate) AND rating.rate >= 4, false) AS high_rated
FROM raw_products
