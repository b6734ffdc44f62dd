"""SQL (DuckDB dialect) stating the expected answers of the file jobs that it can state, used to test them."""

RAW_FILE_INGEST = """SELECT path, CAST(octet_length(content) AS BIGINT) AS length, content FROM landed_files"""

TEXT_FILE_ROUNDTRIP = """SELECT path, text FROM (SELECT path, try(decode(content)) AS text FROM landed_files)
WHERE text IS NOT NULL"""
