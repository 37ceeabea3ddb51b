"""Brute-force reference implementations of the corpus queries, where expressible in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

from workferry.llm.words import ALPHANUMERIC, NOT_SPACE


def _words(char_class: str) -> str:
    lowercased = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercased}, '{char_class}+')"


NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE shingle AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT doc_id, {_words(NOT_SPACE)} AS words FROM documents),
         unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS places(place)
    WHERE len(words) > 0
), sized AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingle USING (doc_id) GROUP BY doc_id
), link AS (
    SELECT near, far
    FROM (SELECT a.doc_id AS near, b.doc_id AS far, count(*) AS shared
          FROM shingle a JOIN shingle b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
          GROUP BY ALL)
    JOIN sized a ON a.doc_id = near JOIN sized b ON b.doc_id = far
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, far FROM reach JOIN link ON near = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id,
       (SELECT count(*) FROM link WHERE near = doc_id) AS n_links
FROM sized JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

BENCHMARK_CONTAMINATION = f"""
WITH document AS (SELECT doc_id, {_words(ALPHANUMERIC)} AS words FROM documents),
item AS (
    SELECT item_id::VARCHAR AS item_id, {_words(ALPHANUMERIC)} AS words,
           least(len(words), 13) AS width
    FROM benchmark WHERE width > 0
), occurrence AS (
    SELECT doc_id, item_id, unnest(range(found, found + width)) AS word
    FROM (SELECT doc_id, found, array_to_string(words[found:found + width - 1], ' ') AS passage
          FROM document, (SELECT DISTINCT width FROM item),
               unnest(range(1, len(words) - width + 2)) AS places(found))
    JOIN (SELECT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS passage
          FROM item, unnest(range(1, len(words) - width + 2)) AS places(place)) USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM document) LEFT JOIN occurrence USING (doc_id)
GROUP BY doc_id, n_words
"""
