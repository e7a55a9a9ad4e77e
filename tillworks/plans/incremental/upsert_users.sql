-- The users table after its updates.
-- uses: user_records, unique_users
SELECT id,
       first(email ORDER BY email IS NULL, fetched_at DESC NULLS LAST, seq DESC) AS email,
       first(username ORDER BY username IS NULL, fetched_at DESC NULLS LAST, seq DESC) AS username,
       first(phone ORDER BY phone IS NULL, fetched_at DESC NULLS LAST, seq DESC) AS phone,
       first(full_name ORDER BY full_name IS NULL, fetched_at DESC NULLS LAST, seq DESC) AS full_name,
       first(city ORDER BY city IS NULL, fetched_at DESC NULLS LAST, seq DESC) AS city,
       first(zipcode ORDER BY zipcode IS NULL, fetched_at DESC NULLS LAST, seq DESC) AS zipcode,
       max(fetched_at) AS updated_at
FROM (FROM user_records WHERE fetched_at IS NOT NULL AND id IS NOT NULL UNION ALL BY NAME FROM unique_users)
GROUP BY id
