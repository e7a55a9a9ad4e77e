-- Carts paired with the edits that revised them within a day.
-- uses: cart_records
WITH summaries AS (
    SELECT DISTINCT is_edit, seq, cart_id, version, epoch_us(fetched_at) AS fetched,
           coalesce(list_sum([try_cast(trunc(entry.quantity) AS BIGINT) FOR entry IN products]), 0)::BIGINT AS units
    FROM cart_records
)
SELECT cart.seq AS cart_seq, edit.seq AS update_seq, cart_id,
       (edit.fetched - cart.fetched) // 1000000 AS delay_seconds,
       cart.units AS units_before, edit.units AS units_after
FROM summaries AS cart JOIN summaries AS edit USING (cart_id)
WHERE edit.is_edit AND NOT cart.is_edit AND edit.version > cart.version
  AND edit.fetched - cart.fetched BETWEEN 0 AND 86400000000
