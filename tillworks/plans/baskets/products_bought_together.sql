-- The five most frequent partners of each product.
-- uses: basket_items
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n_holders FROM basket_items
)
SELECT own.product_id,
       row_number() OVER (PARTITION BY own.product_id ORDER BY count(*) DESC, other.product_id) AS position,
       other.product_id AS partner_id, count(*) AS n_both, n_both / own.n_holders AS confidence,
       confidence / (other.n_holders / (SELECT count(DISTINCT cart_id) FROM basket_items)) AS lift
FROM sized AS own JOIN sized AS other ON own.cart_id = other.cart_id AND own.product_id <> other.product_id
GROUP BY own.product_id, own.n_holders, other.product_id, other.n_holders
HAVING count(*) >= 3
QUALIFY position <= 5
