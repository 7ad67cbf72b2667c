"""DuckDB queries for the SQL-expressible corpus job outputs. Requires a ``crc32`` function."""

DOCUMENT_SIZES = """
SELECT doc_id, strlen(body) + 16 AS size, crc32(encode(body)) AS text_crc32
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""

SECRET_COUNTS = """
SELECT
    doc_id,
    len(list_filter(
        regexp_extract_all(
            body,
            '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
            1
        ),
        lambda value: length(value) >= 8
    )) AS n_assign,
    len(regexp_extract_all(body, 'AKIA[A-Z0-9]{12,}')) AS n_access,
    len(regexp_extract_all(body, '[0-9a-f]{32,}')) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""
