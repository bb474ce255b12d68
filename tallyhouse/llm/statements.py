"""DuckDB reference SQL for validating the queries that have a single correct result."""

import string

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TRANSLATE_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS is_repeated FROM windows
), judged AS (
    SELECT *,
           bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '{_WORD_PATTERN}') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda n: array_to_string(words[n + 1:n + 5], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes p ON p.doc_id = a JOIN sizes q ON q.doc_id = b
    WHERE 100 * common >= 80 * (p.n_shingles + q.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '{_ALPHANUMERIC_WORD_PATTERN}')
               AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '{_ALPHANUMERIC_WORD_PATTERN}') AS words,
           least(len(words), 10) AS size
    FROM benchmark WHERE len(words) > 0
), windows AS (
    SELECT item_id, unnest(list_transform(
        range(len(words) - size + 1), lambda n: array_to_string(words[n + 1:n + size], ' ')
    )) AS passage
    FROM items
), stretches AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start, unnest(list_transform(
        range(len(words) - size + 1), lambda n: array_to_string(words[n + 1:n + size], ' ')
    )) AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM items) ON size <= len(words)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY ALL
"""

LINE_DEDUP_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5
              AND doc_id < max(doc_id) OVER same AS goes
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""
