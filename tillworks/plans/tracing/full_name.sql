-- Each user's names.
SELECT seq, name.firstname, name.lastname, name.firstname || ' ' || name.lastname AS full_name
FROM raw_users
