-- The source columns of a user that are passed on.
SELECT seq, id, email, username, phone FROM raw_users
