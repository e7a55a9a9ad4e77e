-- Per clean table, the rows that a CSV export keeps exactly and those that it alters.
-- uses: clean_tables, clean_exports
WITH kept AS (
    FROM clean_tables INTERSECT ALL FROM clean_exports
), counted AS (
    SELECT name AS table_name, (SELECT count(*) FROM kept WHERE kept.table_name = name) AS in_both,
           (SELECT count(*) FROM clean_tables WHERE clean_tables.table_name = name) AS n_rows
    FROM (VALUES ('products'), ('carts'), ('users')) AS tables (name)
)
SELECT table_name, in_both, n_rows - in_both AS only_left, n_rows - in_both AS only_right FROM counted
