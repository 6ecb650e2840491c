"""Word splitting and normalisation for the text jobs."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Word separators: the six ASCII whitespace characters (space, tab, line feed, carriage
# return, vertical tab, form feed). U+00A0 and other Unicode spaces belong to words.
WORD_SEPARATOR = r"[ \t\n\r\x0B\f]+"

# The ASCII characters of Unicode general category P (punctuation), in code-point order.
ASCII_PUNCTUATION = "!\"#%&'()*,-./:;?@[\\]_{}"


def split_words(text: Column) -> Column:
    """The words of ``text`` as an array, with the empty strings around separators removed."""
    return F.filter(F.split(text, WORD_SEPARATOR, -1), lambda w: w != "")


def is_ascii(word: Column) -> Column:
    """True when every character of ``word`` is ASCII."""
    return word.rlike(r"^[\x00-\x7F]*\z")


def normalize_ascii_word(word: Column) -> Column:
    """:func:`normalize_word` for ASCII words, on the JVM: NFC leaves ASCII unchanged, the
    lower-case mapping of ASCII is A-Z to a-z, and edge punctuation is ASCII_PUNCTUATION."""
    return F.btrim(F.lower(word), F.lit(ASCII_PUNCTUATION))


def normalize_word(word: str) -> str:
    """NFC form, Unicode default lower-case mapping, then leading/trailing punctuation removed.

    Punctuation is any character of Unicode general category P. Inner punctuation stays.
    """
    folded = unicodedata.normalize("NFC", word).lower()
    start, end = 0, len(folded)
    while start < end and unicodedata.category(folded[start]).startswith("P"):
        start += 1
    while end > start and unicodedata.category(folded[end - 1]).startswith("P"):
        end -= 1
    return folded[start:end]


@F.pandas_udf(StringType())
def _normalize(words: pd.Series) -> pd.Series:
    return words.map(normalize_word, na_action="ignore")


# Spark moves filters on deterministic functions below an aggregation, where every occurrence
# of a word would be normalised.
normalize_words = _normalize.asNondeterministic()
