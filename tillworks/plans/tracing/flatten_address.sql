-- The city and zip code of each user record.
SELECT seq, id, address.city, address.zipcode FROM raw_users
