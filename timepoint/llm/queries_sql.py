"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""

_LOWER_TEXT = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""


def _words(table: str, key_col: str, word_pattern: str) -> str:
    """Build a subquery that explodes each text into words, with 1-based positions in ``nth``."""
    return f"""(
        SELECT {key_col}, row_no, len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS nth
        FROM (
            SELECT *, row_number() OVER () AS row_no,
                regexp_extract_all({_LOWER_TEXT}, '{word_pattern}') AS words
            FROM {table}
        )
    )"""


def _ngrams_sql(words_sql: str, width: int) -> str:
    """Build a subquery adding ``run``, the n-gram of up to ``width`` words starting at each word."""
    lead_exprs = ", ".join(f"lead(word, {offset}) OVER text" for offset in range(width))
    return f"""(
        SELECT *, concat_ws(' ', {lead_exprs}) AS run
        FROM {words_sql} WINDOW text AS (PARTITION BY row_no ORDER BY nth)
    )"""


SIMILARITY_COMPONENTS = rf"""
WITH RECURSIVE members AS MATERIALIZED (
    SELECT doc_id, run AS shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM {_ngrams_sql(_words("documents", "doc_id", r"[^\x20\x09-\x0D]+"), 3)}
    WHERE nth = 1 OR nth + 2 <= n_words
    GROUP BY doc_id, run
), links AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM members a JOIN members b USING (shingle)
    WHERE 10 * a.size >= 9 * b.size AND 10 * b.size >= 9 * a.size
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM members) USING (doc_id)
GROUP BY doc_id
"""

_PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BENCHMARK_HITS = f"""
WITH runs AS MATERIALIZED (
    FROM {_ngrams_sql(_words("documents", "doc_id", _PLAIN_WORD), 10)}
), windows AS MATERIALIZED (
    SELECT item_id::VARCHAR AS item, word, run, least(n_words, 10) AS width
    FROM {_ngrams_sql(_words("benchmark", "item_id", _PLAIN_WORD), 10)}
    WHERE nth = 1 OR nth + 9 <= n_words
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item, unnest(range(nth, nth + width)) AS place
        FROM runs r JOIN windows w ON r.word = w.word AND starts_with(r.run || ' ', w.run || ' ')
    )
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM documents
LEFT JOIN (SELECT DISTINCT doc_id, n_words FROM runs) USING (doc_id)
LEFT JOIN hits USING (doc_id)
"""
