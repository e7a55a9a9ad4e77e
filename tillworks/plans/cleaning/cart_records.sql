-- Every cart and cart edit, with the instant that its date text names.
SELECT is_edit, seq, fetched_at, id AS cart_id, userId AS user_id, date AS date_text,
       CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(date AS TIMESTAMPTZ) END AS date,
       products, __v AS version
FROM (SELECT false AS is_edit, * FROM raw_carts UNION ALL SELECT true, * FROM cart_updates)
