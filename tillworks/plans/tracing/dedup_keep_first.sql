-- The kept record of each product id.
SELECT seq, id, title FROM raw_products QUALIFY seq = min(seq) OVER (PARTITION BY id)
