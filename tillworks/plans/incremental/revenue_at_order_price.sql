-- Revenue at the price in force when each line was ordered, and at the first price.
-- uses: priced_lines, product_price_history
SELECT product_id, count(*) AS n_lines, count(*) - count(period.price) AS unpriced_lines,
       coalesce(sum(try(quantity * round(period.price * 100)::BIGINT)), 0)::BIGINT AS revenue_cents,
       coalesce(sum(line.revenue_cents), 0)::BIGINT AS catalog_revenue_cents
FROM priced_lines AS line LEFT JOIN product_price_history AS period
  ON product_id = period.id AND date >= coalesce(valid_from, '-infinity') AND date < coalesce(valid_to, 'infinity')
WHERE product_id IS NOT NULL AND date IS NOT NULL
GROUP BY product_id
