-- Each price before and after rounding.
SELECT seq, price, CASE WHEN isfinite(price) THEN round_even(price * 100, 0) / 100 END AS rounded
FROM raw_products
