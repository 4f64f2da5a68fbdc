"""Reference DuckDB SQL for the corpus queries, used to validate their results on small datasets."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATE_TEXTS = rf"""
WITH RECURSIVE
words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n_words
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents)),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT src, dst FROM common JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, dst FROM reach JOIN links ON other = src)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

VECTOR_LINKS = """
WITH RECURSIVE
links AS MATERIALIZED (
    SELECT a.vec_id AS src, b.vec_id AS dst FROM embeddings a, embeddings b
    WHERE a.vec_id <> b.vec_id
      AND list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.9),
reach AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT vec_id, dst FROM reach JOIN links ON other = src)
SELECT vec_id, (SELECT count(*) FROM links WHERE src = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""

BASE_LICENSE_PHRASES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) - 1 AS place FROM split),
places AS (
    SELECT doc_id, place, CASE
        WHEN word = 'cc' AND lead(word) OVER text = 'by' THEN 'cc-by'
        ELSE CASE concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text)
            WHEN 'general public license' THEN 'gpl'
            WHEN 'all rights reserved' THEN 'reserved' END END AS label
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, len(w) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id, len(w)
"""

PERSONAL_DATA_COUNTS = r"""
WITH found AS (
    SELECT doc_id,
        regexp_extract_all(t, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+') AS emails,
        regexp_extract_all(t, '[0-9]+(\.[0-9]+){3}') AS ips,
        [regexp_extract_all(reverse(m), '[0-9]')::INT[]
            FOR m IN regexp_extract_all(t, '[0-9]([ -]?[0-9])+')] AS cards,
        [len(regexp_extract_all(m, '[0-9]'))
            FOR m IN regexp_extract_all(t, '\+[0-9][ ().0-9-]+[0-9]')] AS phones
    FROM (SELECT doc_id, coalesce(text, '') AS t FROM documents))
SELECT doc_id, len(emails) AS n_email,
    len([m FOR m IN ips IF list_max(string_split(m, '.')::DOUBLE[]) <= 255]) AS n_ip,
    len([c FOR c IN cards IF len(c) BETWEEN 12 AND 19 AND list_sum(
        list_transform(c, lambda d, i: if(i % 2 = 1, d, 2 * d % 10 + d // 5))) % 10 = 0]) AS n_card,
    len([n FOR n IN phones IF n BETWEEN 9 AND 15]) AS n_phone
FROM found
"""
