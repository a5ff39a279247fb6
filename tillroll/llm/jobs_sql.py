"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

DECONTAMINATION = r"""
WITH split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[n:n + 12], ' ') FOR n IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM split WHERE kind = 'item' AND len(words) > 0
), document_windows AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]) AS passage
    FROM split JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words) WHERE kind = 'document'
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
          FROM document_windows JOIN item_windows USING (passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits ON hits.doc_id = id WHERE kind = 'document'
"""

SUBSTRING_DEDUP = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place,
           unnest([array_to_string(words[n:n + 34], ' ') FOR n IN range(1, len(words) - 33)]) AS passage
    FROM split
), counted AS (
    SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM placed
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (FROM counted QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

PAGE_ARCHIVES = """
WITH measured AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END
               AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM measured
"""
