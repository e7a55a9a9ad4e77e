-- Each price as dollar text.
SELECT seq, price, CASE WHEN isfinite(price) THEN printf('$%.2f', price) END AS shown FROM raw_products
