-- Lines, units and revenue per hour and category.
-- uses: priced_lines
SELECT date_trunc('hour', date AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, category,
       count(*) AS n_lines, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue_cents), 0)::BIGINT AS revenue_cents
FROM priced_lines
WHERE date IS NOT NULL
GROUP BY 1, 2
