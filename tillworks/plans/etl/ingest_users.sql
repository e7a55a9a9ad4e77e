-- Typed user records of the usable pages.
-- uses: page_records
SELECT page_id, position, try_cast(record ->> 'id' AS BIGINT) AS id, record ->> 'email' AS email,
       record ->> 'username' AS username, record ->> 'phone' AS phone,
       record ->> '$.name.firstname' AS firstname, record ->> '$.name.lastname' AS lastname,
       record ->> '$.address.city' AS city, record ->> '$.address.street' AS street,
       try_cast(record ->> '$.address.number' AS BIGINT) AS number,
       record ->> '$.address.zipcode' AS zipcode,
       record ->> '$.address.geolocation.lat' AS latitude,
       record ->> '$.address.geolocation.long' AS longitude,
       try_cast(record ->> '__v' AS BIGINT) AS version
FROM page_records
WHERE endpoint = 'users'
