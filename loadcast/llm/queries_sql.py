"""DuckDB equivalents of the :mod:`loadcast.llm.queries` jobs that can be expressed in SQL."""

_CASE_FOLDED_CTE = """
    folded AS (
        SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                 'abcdefghijklmnopqrstuvwxyz') AS content
        FROM documents
    )
"""

EXACT_DUPLICATES_SQL = f"""
    WITH {_CASE_FOLDED_CTE}
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
    FROM folded WINDOW copies AS (PARTITION BY content)
"""

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    grouped AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads),
    typed AS (SELECT *, strlen(payload) >= 1000 AND page_id != original AS revisit FROM grouped)
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(revisit, 'revisit', 'response') AS record_type,
           if(revisit, original, NULL) AS refers_to
    FROM typed
"""

SIMILARITY_CLUSTERS_SQL = rf"""
    WITH RECURSIVE {_CASE_FOLDED_CTE},
    split AS (SELECT doc_id, regexp_extract_all(content, '[^ \t-\r]+') AS words FROM folded),
    shingles AS (
        SELECT doc_id, unnest(list_distinct([
            coalesce(array_to_string(words[start:start + 4], ' '), '')
            FOR start IN range(1, greatest(len(words) - 3, 2))
        ])) AS shingle
        FROM split
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    ),
    reached(doc_id, other) AS (
        FROM links
        UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.doc_id
    )
    FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id)
    JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
