"""Brute-force DuckDB SQL reference implementations of selected queries, for validating results on a small dataset."""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), runs AS MATERIALIZED (
    SELECT is_item, id, pos, list(word) OVER (
        PARTITION BY is_item, id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM worded)
), windows AS MATERIALIZED (
    SELECT id::VARCHAR AS item_id, run, len(run) AS size FROM runs WHERE is_item AND (len(run) = 10 OR pos = 1)
), hits AS (
    SELECT id, item_id, unnest(range(pos, pos + size)) AS hit
    FROM (SELECT id, pos, run[1:size] AS run FROM runs, (SELECT DISTINCT size FROM windows) WHERE NOT is_item)
    JOIN windows USING (run)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id, len(words)"""

DEDUPLICATED_PASSAGES = r"""
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos, len(words) AS size
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), runs AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
), judged AS (
    SELECT *, pos + 12 <= size AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM runs
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY pos ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY pos) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE runs AS (
    SELECT doc_id, pos, list(word) OVER (
        PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos
        FROM (SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents)
    )
), shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle FROM runs WHERE len(run) = 5 OR pos = 1)
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, min(origin) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       doc_id = min(origin) AS kept
FROM reached
GROUP BY doc_id"""

BENCHMARK_RANKINGS = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), counted AS MATERIALIZED (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT id) OVER () AS n_documents, sum(tf) OVER () AS n_terms
    FROM counted
    WHERE NOT is_item
), scored AS (
    SELECT asked.id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * postings.tf // (1000 * postings.tf + 20 * (50 + 50 * n * n_documents // n_terms)))
    )::BIGINT AS score
    FROM postings JOIN counted AS asked USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 50"""

FORMATTED_CONVERSATIONS = r"""
WITH turns AS (
    SELECT *, row_number() OVER own AS place, lag(role, 1, '^') OVER own AS before, lead(role) OVER own AS after
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
    WINDOW own AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
       sum(if(role = 'assistant', length(text), 0))::BIGINT AS loss_chars,
       sha256(string_agg(if(role = 'assistant', text, ''), '' ORDER BY place)) AS loss_sha256,
       sum(length('<|im_start|>' || url_encode(role) || chr(10) || text || '<|im_end|>' || chr(10))
           + len(regexp_extract_all(text, '<\\*\|(im_start|im_end|endoftext)\|>')))::BIGINT
           + length('<|endoftext|>') AS formatted_chars,
       count(*) FILTER (before || ' ' || role NOT IN (
           '^ system', '^ user', 'system user', 'user assistant', 'assistant user', 'assistant tool',
           'tool assistant', 'tool tool'
       )) + count(*) FILTER (after IS NULL AND role <> 'assistant') AS n_faults
FROM turns
GROUP BY conv_id"""
