-- Every line with its UTC day and month, its product and its revenue.
-- uses: clean_carts, clean_products
SELECT *, (date AT TIME ZONE 'UTC')::DATE AS day, date_trunc('month', day)::DATE AS month,
       try(quantity * round(price * 100)::BIGINT) AS revenue_cents
FROM clean_carts LEFT JOIN clean_products ON product_id = id
