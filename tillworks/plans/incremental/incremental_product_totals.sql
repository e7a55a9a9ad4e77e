-- Each product's units before and after the cart edits.
-- uses: versioned_lines
SELECT product_id,
       coalesce(sum(quantity) FILTER (at_start), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (at_start AND changed), 0)::BIGINT AS units_removed,
       coalesce(sum(quantity) FILTER (at_end AND changed), 0)::BIGINT AS units_added,
       coalesce(sum(quantity) FILTER (at_end), 0)::BIGINT AS units_after
FROM versioned_lines
WHERE product_id IS NOT NULL
GROUP BY product_id
