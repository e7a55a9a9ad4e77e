-- The lines of each cart's current version.
-- uses: versioned_lines
SELECT cart_id, line_no, user_id, date, product_id, quantity, version FROM versioned_lines WHERE at_end
