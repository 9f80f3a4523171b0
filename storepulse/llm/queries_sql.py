"""Independent DuckDB SQL reference for near-duplicate clustering, comparing all document pairs that share a shingle."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

NEAR_DUPLICATE_CLUSTERS_SQL = f"""
    WITH RECURSIVE
    worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM worded WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    common AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ),
    links AS (
        SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
    ),
    reached(doc_id, target) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = target
    )
    SELECT doc_id, n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
