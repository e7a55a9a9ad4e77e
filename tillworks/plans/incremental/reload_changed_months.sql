-- Each month's lines before and after the cart edits.
-- uses: versioned_lines
SELECT coalesce(strftime(date AT TIME ZONE 'UTC', '%Y-%m'), 'unknown') AS month,
       count(*) FILTER (at_start) AS lines_before, count(*) FILTER (at_end) AS lines_after,
       coalesce(sum(quantity) FILTER (at_end), 0)::BIGINT AS units_after, bool_or(changed) AS rewritten
FROM versioned_lines
GROUP BY 1
