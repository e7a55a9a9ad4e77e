-- The cart-line table after each of five loads.
-- uses: cart_entries
SELECT step, mode, outcome, count(is_edit) AS n_rows, coalesce(sum(quantity), 0)::BIGINT AS units
FROM (VALUES (1, 'fail', 'loaded', [false]), (2, 'replace', 'loaded', [true]),
             (3, 'append', 'loaded', [true, false]), (4, 'fail', 'refused', [true, false]),
             (5, 'replace', 'loaded', [false])) AS steps (step, mode, outcome, held)
LEFT JOIN cart_entries ON list_contains(held, is_edit)
GROUP BY ALL
