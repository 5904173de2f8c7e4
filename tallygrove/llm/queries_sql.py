"""DuckDB reference queries for testing the :mod:`tallygrove.llm.queries` results that can be expressed in SQL."""

URL_VERDICTS = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), addresses AS (
    SELECT row_number() OVER () AS n, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a
LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY strlen(r.host || r.path) DESC) = 1
"""

BASE_QUALITY_COUNTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT n, i, [word, lead(word, 1) OVER text_order, lead(word, 2) OVER text_order] AS run
    FROM (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts)
    WINDOW text_order AS (PARTITION BY n ORDER BY i)
), repeats AS (
    SELECT n, count(DISTINCT i + step) AS n_covered
    FROM (SELECT n, i FROM windows QUALIFY count(*) OVER (PARTITION BY n, run) > 1), range(3) steps(step)
    GROUP BY n
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (n)
"""

DOCUMENT_AND_SOURCE_SIZES = r"""
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
       CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM documents
"""
