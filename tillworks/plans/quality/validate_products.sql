-- Each rule that each raw product breaks.
SELECT * FROM (
    SELECT seq, unnest([
        CASE WHEN id IS NULL THEN 'missing_id' WHEN seq > first_seq THEN 'repeated_id' END,
        CASE WHEN regexp_matches(title, '[^\pZ\t-\r\x85]') IS NOT TRUE THEN 'blank_title' END,
        CASE WHEN regexp_matches(category, '[^\pZ\t-\r\x85]') IS NOT TRUE THEN 'blank_category' END,
        CASE WHEN isfinite(price) IS NOT TRUE THEN 'missing_price'
             WHEN round_even(price * 100, 0) NOT BETWEEN 1 AND 99900 THEN 'price_without_tier' END,
        CASE WHEN isfinite(rating.rate) IS NOT TRUE THEN 'missing_rating'
             WHEN rating.rate NOT BETWEEN 0 AND 5 THEN 'rating_out_of_range' END
    ]) AS rule, id
    FROM (SELECT *, min(seq) OVER (PARTITION BY id) AS first_seq FROM raw_products)
)
WHERE rule IS NOT NULL
