"""Reference SQL (DuckDB) for the file-service jobs."""

LIST_FILES = """
SELECT root, name FROM file_entries WHERE kind = 'file' AND depth = 1"""

LIST_FILES_RECURSIVE = """
SELECT root, path, name, depth, size_bytes, modified_at FROM file_entries WHERE kind = 'file'"""

_ANSWERS = """
WITH requests AS (
  SELECT DISTINCT request_id, root, name FROM lookup_requests WHERE method = 'get_file'
),
answers AS (
  SELECT r.request_id, r.root, r.name,
         CASE WHEN EXISTS (SELECT 1 FROM file_entries e
                           WHERE e.kind = 'file' AND e.root = r.root AND e.name = r.name)
              THEN 'Exists!' ELSE 'File not found.' END AS status
  FROM requests r
)"""

FIND_FILES = _ANSWERS + """
SELECT request_id, root, name, status FROM answers"""

MOST_REQUESTED_MISSING_NAMES = _ANSWERS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, name) AS INTEGER) AS rank, name,
       n AS n_requests
FROM (
  SELECT name, CAST(count(DISTINCT request_id) AS BIGINT) AS n FROM answers
  WHERE status = 'File not found.' AND name IS NOT NULL GROUP BY name
) ORDER BY n DESC, name LIMIT 20"""

DUPLICATE_FILE_NAMES = """
SELECT root, name, CAST(count(DISTINCT parent) AS BIGINT) AS n_dirs,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM file_entries WHERE kind = 'file' GROUP BY root, name HAVING count(DISTINCT parent) >= 2"""

DIRECTORY_SIZES = """
WITH dirs AS (
  SELECT root, path, depth FROM file_entries WHERE kind = 'dir'
  UNION ALL SELECT DISTINCT root, root, 0 FROM file_entries
)
SELECT d.root, d.path, CAST(d.depth AS INTEGER) AS depth,
       CAST(count(e.path) FILTER (WHERE e.kind = 'file') AS BIGINT) AS n_files,
       CAST(coalesce(sum(e.size_bytes) FILTER (WHERE e.kind = 'file'), 0) AS BIGINT)
         AS total_bytes,
       CAST(count(e.path) FILTER (WHERE e.kind = 'dir') AS BIGINT) AS n_subdirs
FROM dirs d LEFT JOIN file_entries e ON starts_with(e.path, d.path || '/')
GROUP BY d.root, d.path, d.depth"""

FILE_EXTENSION_SUMMARY = """
SELECT root,
       CASE WHEN strpos(name, '.') > 0
                 AND length(name) - length(split_part(name, '.', -1)) > 1
                 AND length(split_part(name, '.', -1)) > 0
            THEN lower(split_part(name, '.', -1)) ELSE '' END AS extension,
       CAST(count(*) AS BIGINT) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM file_entries WHERE kind = 'file' GROUP BY 1, 2"""
