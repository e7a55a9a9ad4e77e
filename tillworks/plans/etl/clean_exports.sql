-- The three clean tables after a trip through CSV, which turns empty text into null.
-- uses: clean_tables
SELECT * REPLACE (
    nullif(title, '') AS title, nullif(description, '') AS description,
    nullif(category, '') AS category, nullif(image, '') AS image, nullif(email, '') AS email,
    nullif(username, '') AS username, nullif(phone, '') AS phone, nullif(city, '') AS city,
    nullif(zipcode, '') AS zipcode)
FROM clean_tables
