"""Reference SQL (DuckDB) for the word jobs."""

_WORDS = r"""
WITH words AS (
  SELECT source, w AS word
  FROM (SELECT source, unnest(regexp_split_to_array(line, '[ \t\n\r\x0B\f]+')) AS w
        FROM text_lines)
  WHERE w <> ''
)"""

WORD_COUNT = _WORDS + """
SELECT word, CAST(count(*) AS BIGINT) AS n FROM words GROUP BY word"""

WORD_COUNT_BY_SOURCE = _WORDS + """
SELECT source, word, CAST(count(*) AS BIGINT) AS n FROM words GROUP BY source, word"""

TOP_WORDS = _WORDS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM (
  SELECT word, CAST(count(*) AS BIGINT) AS n FROM words GROUP BY word
) ORDER BY n DESC, word LIMIT 20"""

# Lower-casing follows the Unicode default mapping, including the final form of sigma at the
# end of a word, which DuckDB's lower() does not apply by itself.
WORD_COUNT_NORMALIZED = _WORDS + r""",
folded AS (
  SELECT regexp_replace(
           regexp_replace(lower(nfc_normalize(word)), '(\pL\pM*)σ(\PL|$)', '\1ς\2', 'g'),
           '^\pP+|\pP+$', '', 'g') AS word
  FROM words
)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM folded WHERE word <> '' GROUP BY word"""
