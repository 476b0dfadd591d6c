"""Naive DuckDB reference queries, used by tests to check the corpus reports expressible in SQL."""

REPEATED_WORDS = r"""
    WITH word AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
              FROM documents)),
    ahead AS (
        SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place
                                   ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS words
        FROM word),
    judged AS (
        SELECT doc_id, word, place,
               len(words) = 20 AND row_number() OVER (
                   PARTITION BY array_to_string(words, ' ') ORDER BY doc_id, place) > 1 AS repeats
        FROM ahead),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place
                                         ROWS 19 PRECEDING) AS removed
        FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(ifnull(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

BENCHMARK_CONTAMINATION = r"""
    WITH both_tables AS (
        SELECT id, is_item, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
        FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
              UNION ALL SELECT item_id, true, text FROM benchmark)),
    widths AS (
        SELECT DISTINCT least(len(words), 5) AS width FROM both_tables
        WHERE is_item AND len(words) > 0),
    shingles AS (
        SELECT DISTINCT id, is_item,
               unnest([array_to_string(words[n : n + width - 1], ' ')
                       FOR n IN range(1, len(words) - width + 2)]) AS shingle
        FROM both_tables JOIN widths ON NOT is_item OR width = least(len(words), 5)),
    wanted AS (
        SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
        FROM shingles WHERE is_item),
    found AS (
        SELECT id AS doc_id, item_id, count(*) / size AS share
        FROM shingles JOIN wanted USING (shingle) WHERE NOT is_item
        GROUP BY id, item_id, size HAVING 5 * count(*) >= 4 * size)
    SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
           first(item_id ORDER BY share DESC, item_id) AS item_id, max(share) AS containment
    FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id"""
