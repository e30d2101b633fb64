"""DuckDB reference SQL for the corpus queries that can be expressed in SQL."""

_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_LOWER = "'abcdefghijklmnopqrstuvwxyz'"

EXACT_DUPLICATES = f"""
WITH digests AS (SELECT doc_id, sha256(translate(coalesce(text, ''), {_UPPER}, {_LOWER})) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, text_sha256
FROM digests WINDOW equal AS (PARTITION BY text_sha256)"""

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
    ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
located AS (
    SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS address,
        split_part(split_part(address, '#', 1), '?', 1) AS rest
    FROM pages),
parsed AS (
    SELECT page_id, translate(split_part(rest, '/', 1), {_UPPER}, {_LOWER}) AS host, rest[length(host) + 1:] AS path
    FROM located)
SELECT page_id, host, path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict FROM rules r
    WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
    ORDER BY length(rule) DESC LIMIT 1) best ON true"""

# Covers every column of language_model_scores except the Bloom filter score.
UNIGRAM_SCORES = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS number, doc_id, coalesce(crc32(doc_id::VARCHAR) % 10 = 0, false) AS held_out,
        regexp_extract_all(translate(coalesce(text, ''), {_UPPER}, {_LOWER}), '[^\x20\x09-\x0D]+') || [' '] AS tokens
    FROM documents),
tokens AS MATERIALIZED (SELECT number, doc_id, held_out, unnest(tokens) AS token FROM texts),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS total, total + 0.1::DOUBLE * (count(*) + 1) AS smoothed FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, (SELECT total FROM totals) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1::DOUBLE) / (SELECT smoothed FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY number, doc_id, held_out"""
