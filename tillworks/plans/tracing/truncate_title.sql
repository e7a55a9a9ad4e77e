-- Each stripped title and its chart label.
-- uses: strip_text
SELECT seq, stripped, left(stripped, 30) AS label FROM strip_text
