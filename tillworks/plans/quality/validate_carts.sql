-- Each rule that each raw cart or its entries break.
-- uses: cart_records
WITH cart_rules AS (
    SELECT seq, unnest([
        CASE WHEN cart_id IS NULL THEN 'missing_id' WHEN seq > first_seq THEN 'repeated_id' END,
        CASE WHEN user_id IS NULL THEN 'missing_user' END,
        CASE WHEN date_text IS NULL THEN 'missing_date' WHEN date IS NULL THEN 'unreadable_date' END,
        CASE WHEN coalesce(len(products), 0) = 0 THEN 'no_entries' END
    ]) AS rule, cart_id AS id
    FROM (SELECT *, min(seq) OVER (PARTITION BY cart_id) AS first_seq FROM cart_records WHERE NOT is_edit)
), entry_rules AS (
    SELECT seq, unnest([
        CASE WHEN entry.productId IS NULL THEN 'missing_product' END,
        CASE WHEN isfinite(entry.quantity) IS NOT TRUE THEN 'missing_quantity'
             WHEN entry.quantity < 1 OR entry.quantity <> trunc(entry.quantity) THEN 'bad_quantity' END
    ]) AS rule, id
    FROM (SELECT seq, id, unnest(products) AS entry FROM raw_carts)
)
SELECT *, NULL::BIGINT AS n_entries FROM cart_rules WHERE rule IS NOT NULL
UNION ALL
SELECT *, count(*) FROM entry_rules WHERE rule IS NOT NULL GROUP BY ALL
