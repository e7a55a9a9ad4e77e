-- The ten best products per category by vote-weighted rating.
-- uses: clean_products
WITH scored AS (
    SELECT *, (rating_count * rating_rate
               + 50 * (sum(rating_count * rating_rate) OVER () / sum(rating_count) OVER ()))
              / (rating_count + 50) AS score
    FROM clean_products
    WHERE id IS NOT NULL AND category IS NOT NULL AND rating_rate BETWEEN 0 AND 5 AND rating_count >= 1
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY score DESC, id) AS position,
       id, title, rating_rate, rating_count, score
FROM scored
QUALIFY position <= 10
