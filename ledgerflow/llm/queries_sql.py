"""Brute-force DuckDB reference SQL for the full output or leading columns of some corpus queries."""

_LOWERCASE_TEXT = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

EXACT_COPY_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""

NEAR_COPY_COMPONENTS = f"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member)
SELECT doc_id, n_shingles, min(member) AS component_id, count(*) AS component_size
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

# The leading columns of `archive_round_trip`.
ARCHIVED_PAYLOADS = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       IF(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM (
    SELECT *, IF(strlen(payload) >= 1000,
                 nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""

# The leading columns of `quality_verdicts`.
QUALITY_SIGNALS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, {_WORD_PATTERN})) AS lines
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS phrase
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= n - 4),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word_no) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word_no FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(body) - length(regexp_replace(body, {_WORD_PATTERN}, '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
