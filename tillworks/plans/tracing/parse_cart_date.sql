-- Each date text and its instant.
-- uses: cart_records
SELECT seq, date_text AS date, cart_records.date AS instant FROM cart_records WHERE NOT is_edit
