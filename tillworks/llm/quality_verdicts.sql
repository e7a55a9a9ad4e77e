WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, lang, source, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_id, place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM (SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts)
    WINDOW onward AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, count(DISTINCT covered) AS n
    FROM (SELECT row_id, unnest(range(place, place + 3)) AS covered
          FROM (FROM windows WHERE three IS NOT NULL
                QUALIFY count(*) OVER (PARTITION BY row_id, three) > 1))
    GROUP BY row_id
), counts AS (
    SELECT row_id, doc_id, lang, source, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, len(lines) AS n_lines
    FROM parts LEFT JOIN repeated USING (row_id)
), signals AS (
    SELECT *, pow(1.02, ceil(ln(greatest(ratio, 1e-4)) / ln(1.02))) AS rounded
    FROM (SELECT row_id, lang, source, unnest([1, 2, 3, 4]) AS place,
                 unnest(['word_length', 'symbols', 'dup_lines', 'repeat_words']) AS signal,
                 unnest([0.5, 0.03, 0.2, 0.15]) AS least_spread,
                 unnest([word_chars / n_words, n_symbols / n_words, n_dup_lines / n_lines,
                         n_repeat_words / n_words]) AS ratio
          FROM counts WHERE n_words > 0)
), fenced AS (
    SELECT *,
           CASE WHEN count(*) OVER own >= 100 THEN quantile_disc(rounded, [0.25, 0.75]) OVER own
                WHEN count(*) OVER kin >= 100 THEN quantile_disc(rounded, [0.25, 0.75]) OVER kin
                ELSE quantile_disc(rounded, [0.25, 0.75]) OVER (PARTITION BY signal) END AS q
    FROM signals
    WINDOW own AS (PARTITION BY signal, lang, source), kin AS (PARTITION BY signal, lang)
), outliers AS (
    SELECT row_id, string_agg(signal, ',' ORDER BY place) AS names
    FROM (SELECT *, 3 * greatest(q[2] - q[1], least_spread) AS margin FROM fenced)
    WHERE ratio > q[2] + margin OR signal = 'word_length' AND ratio < q[1] - margin
    GROUP BY row_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND names IS NULL AS kept, coalesce(names, '') AS outlying
FROM counts LEFT JOIN outliers USING (row_id)
