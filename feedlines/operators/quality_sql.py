"""Reference SQL (DuckDB) for the data-quality reports."""

from feedlines.sources.records_sql import QUOTE_PARSED, RATING_PARSED, SALARY_PARSED, with_ctes

REJECTED_LINE_REPORT = with_ctes(SALARY_PARSED, QUOTE_PARSED, RATING_PARSED) + """
SELECT feed, reason, CAST(count(*) AS BIGINT) AS n_lines, min(seq) AS first_seq FROM (
  SELECT 'salary' AS feed, reason, seq FROM salary_checked WHERE reason IS NOT NULL
  UNION ALL SELECT 'quote', reason, seq FROM quote_checked WHERE reason IS NOT NULL
  UNION ALL SELECT 'rating', reason, seq FROM rating_checked WHERE reason IS NOT NULL
) GROUP BY feed, reason
"""

REPEATED_LINE_REPORT = """
SELECT feed, line, CAST(count(*) AS BIGINT) AS n_copies, min(seq) AS first_seq,
       max(seq) AS last_seq
FROM (
  SELECT 'salary' AS feed, line, seq FROM salary_lines
  UNION ALL SELECT 'quote', line, seq FROM quote_lines
  UNION ALL SELECT 'rating', line, seq FROM rating_lines
) GROUP BY feed, line HAVING count(*) >= 2
"""
