"""DuckDB reference implementations of the corpus queries expressible in SQL, used as expected results in tests."""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""

REPEATED_PASSAGES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_id, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM docs
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY row_id ORDER BY place
                                          ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM words
), judged AS (
    SELECT *, place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
), kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM covered WHERE removed IS NOT TRUE GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(content, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_id)
"""

_NORMALIZED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_NORMALIZED_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS} AS words FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM items WHERE len(words) > 0
), ahead AS (
    SELECT row_id, place, list(word) OVER (PARTITION BY row_id ORDER BY place
                                           ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), passages AS (
    SELECT row_id, place, array_to_string(words[:width], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), hits AS (
    SELECT row_id, item_id, unnest(range(place, place + width)) AS hit FROM passages JOIN windows USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (row_id)
GROUP BY row_id, doc_id
"""
