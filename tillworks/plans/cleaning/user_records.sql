-- Every user record, cleaned. Those of the first pull have no fetched_at.
SELECT seq, fetched_at, id,
       lower(regexp_replace(email, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS email,
       regexp_replace(username, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS username,
       phone, name.firstname || ' ' || name.lastname AS full_name,
       address.city AS city, address.zipcode AS zipcode
FROM (FROM raw_users UNION ALL BY NAME FROM user_updates)
