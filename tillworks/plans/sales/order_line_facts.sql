-- Every line beside its product and user.
-- uses: priced_lines, unique_users
SELECT cart_id, user_id, date, product_id, quantity, title, category, price, price_tier, city, zipcode,
       line.id IS NOT NULL AS product_known, buyer.id IS NOT NULL AS user_known, revenue_cents
FROM priced_lines AS line LEFT JOIN unique_users AS buyer ON user_id = buyer.id
