"""DuckDB reference implementations of the queries that can be expressed in SQL."""

URL_VERDICTS = """
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'),
           ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), addresses AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT a.page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a
LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY a.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

# Brute force: only suitable for small tables with equal-length vectors and unique ids.
EMBEDDING_CLASSES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS partner
    FROM usable a
    JOIN usable b ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached (vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT r.vec_id, l.partner FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id,
       (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reached r
GROUP BY vec_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id,
           url,
           strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id,
       payload_bytes,
       array_to_string(list_transform(
           range(1, 160, 5),
           lambda at_bit:
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, at_bit, 5))::INT + 1]
       ), '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to,
       array_to_string(list_transform(
           string_split(coalesce(nullif(url, ''), 'about:blank'), ''),
           lambda c: CASE WHEN c <= ' ' OR c = chr(127) THEN printf('%%%02X', ord(c)) ELSE c END
       ), '') AS url,
       NULL::VARCHAR AS error
FROM payloads
"""
