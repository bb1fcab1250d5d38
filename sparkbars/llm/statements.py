"""Brute-force DuckDB SQL reference implementations of the corpus queries, used as test oracles. Not meant to scale."""

ARCHIVED_CAPTURES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), referred AS (
    SELECT *,
        if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS origin
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(origin IS NULL, 'response', 'revisit') AS record_type, origin AS refers_to
FROM referred
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME SELECT true AS is_item, CAST(item_id AS VARCHAR) AS item_id, text FROM benchmark
    )
), placed AS (
    SELECT row_no, is_item, item_id, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), sizes AS (
    SELECT DISTINCT least(n_words, 13) AS size FROM placed WHERE is_item
), phrases AS MATERIALIZED (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed, sizes
    WINDOW ahead AS (PARTITION BY row_no, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)
    QUALIFY place + size - 1 <= n_words
), hits AS (
    SELECT doc.row_no, item.item_id, unnest(range(doc.place, doc.place + doc.size)) AS place
    FROM phrases AS doc JOIN phrases AS item USING (phrase)
    WHERE NOT doc.is_item AND item.is_item AND item.size = least(item.n_words, 13)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), passages AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT row_no, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS starts_repeat FROM passages
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
"""

EXACT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(folded) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY folded)
"""

BEST_MATCHING_DOCUMENTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME SELECT DISTINCT true AS is_item, item_id, text FROM benchmark
    )
), counts AS MATERIALIZED (
    SELECT row_no, is_item, doc_id, item_id, term, count(*) AS tf
    FROM (
        SELECT * EXCLUDE (text), unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT row_no, doc_id, term, tf,
        floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
        25 + 75 * sum(tf) OVER (PARTITION BY row_no) * n_docs // n_terms AS norm
    FROM counts, (SELECT count(DISTINCT row_no) AS n_docs, sum(tf) AS n_terms FROM counts WHERE NOT is_item)
    WHERE NOT is_item
), scores AS (
    SELECT item.row_no AS item_no, item.item_id, doc.row_no, doc.doc_id,
        sum(item.tf * weight * (1000000000 * doc.tf // (1000 * doc.tf + 8 * norm)))::BIGINT AS score
    FROM counts AS item JOIN postings AS doc USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id NULLS LAST)::INT AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
