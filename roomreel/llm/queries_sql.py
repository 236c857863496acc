"""DuckDB reference implementations of the `queries` that can be expressed in SQL, for comparison in tests."""

import string

_LOWER_ASCII = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWER_ASCII}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_COPIES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWER_ASCII} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""

BENCHMARK_LEAKS = f"""
WITH items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, words[start : start + size - 1] AS words
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items WHERE size > 0)
),
texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
places AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
),
runs AS (SELECT doc_id, start, size, words[1 : size] AS words FROM places, (SELECT DISTINCT size FROM windows)),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM runs JOIN windows USING (size, words))
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""
