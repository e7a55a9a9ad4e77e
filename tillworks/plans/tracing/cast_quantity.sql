-- Each quantity and its whole units.
SELECT seq, entry.quantity, try_cast(trunc(entry.quantity) AS BIGINT) AS units
FROM (SELECT seq, unnest(products) AS entry FROM raw_carts)
