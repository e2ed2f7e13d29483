"""DuckDB statements for the parts of the corpus queries that can be expressed in SQL."""

BASE_QUALITY_MEASURES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS first,
        unnest(list_transform(
            range(1, len(words) - 6), lambda n: array_to_string(words[n:n + 7], ' '))) AS content
    FROM texts
), repeated AS (
    SELECT doc_id, first FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(first, first + 8)) AS word FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

RECORD_TYPES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first
    FROM pages
)
SELECT page_id, payload_bytes, if(page_id = first, 'response', 'revisit') AS record_type,
    nullif(first, page_id) AS refers_to
FROM payloads
"""

SECRET_COUNTS = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
    len(list_filter(regexp_extract_all(text,
        '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)',
        2), lambda secret: length(secret) >= 6)) AS n_assign,
    len(list_filter(
        regexp_extract_all(text, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 20)) AS n_access,
    len(list_filter(
        regexp_extract_all(text, '[0-9a-f]+'), lambda found: length(found) >= 24)) AS n_hex
FROM texts
"""
