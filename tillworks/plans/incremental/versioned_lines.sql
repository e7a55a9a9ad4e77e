-- Every line of every cart version, marked if that version is current at the start or at the end.
-- uses: cart_records, cart_entries
WITH ranked AS (
    SELECT DISTINCT is_edit, seq,
           NOT is_edit AND rank() OVER (
               PARTITION BY cart_id, is_edit
               ORDER BY version DESC NULLS LAST, fetched_at DESC, seq DESC) = 1 AS at_start,
           rank() OVER newest_first = 1 AS at_end, first_value(is_edit) OVER newest_first AS changed
    FROM cart_records
    WHERE cart_id IS NOT NULL
    WINDOW newest_first AS (
        PARTITION BY cart_id ORDER BY version DESC NULLS LAST, fetched_at DESC, is_edit DESC, seq DESC)
)
SELECT DISTINCT * FROM cart_entries JOIN ranked USING (is_edit, seq) WHERE at_start OR at_end
