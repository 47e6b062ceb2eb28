"""DuckDB SQL for :mod:`rollcall.llm.jobs`."""

EXACT_COPIES = r"""
    SELECT doc_id,
           first(doc_id) OVER (copies ORDER BY length(text) DESC, doc_id) AS keep_id,
           count(*) OVER copies AS group_size,
           doc_id = keep_id AS kept,
           text_sha256
    FROM (
        SELECT doc_id, coalesce(text, '') AS text,
               sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
        FROM documents)
    WINDOW copies AS (PARTITION BY text_sha256)"""
