-- Each rule that each raw user breaks.
SELECT * FROM (
    SELECT seq, unnest([
        CASE WHEN id IS NULL THEN 'missing_id' WHEN seq > first_seq THEN 'repeated_id' END,
        CASE WHEN regexp_matches(email, filled) IS NOT TRUE THEN 'blank_email'
             WHEN NOT regexp_full_match(
                 regexp_replace(email, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
                 '[^@\pZ\t-\r\x85]+@[^@\pZ\t-\r\x85]+') THEN 'malformed_email' END,
        CASE WHEN regexp_matches(username, filled) IS NOT TRUE THEN 'blank_username' END,
        CASE WHEN (regexp_matches(name.firstname, filled) AND regexp_matches(name.lastname, filled))
             IS NOT TRUE THEN 'incomplete_name' END,
        CASE WHEN (regexp_matches(address.city, filled) AND regexp_matches(address.zipcode, filled))
             IS NOT TRUE THEN 'incomplete_address' END
    ]) AS rule, id
    FROM (SELECT *, min(seq) OVER (PARTITION BY id) AS first_seq, '[^\pZ\t-\r\x85]' AS filled FROM raw_users)
)
WHERE rule IS NOT NULL
