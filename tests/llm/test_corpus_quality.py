import re
from collections import defaultdict

import pytest

from feedlines.llm.corpus_quality import WORD, corpus_quality
from tests.llm.test_repeats import plain_rest
from tests.llm.texts import documents, prose, rows


def runs(text):
    words = re.findall(WORD, text or "")
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def plain_report(given):
    sets = [runs(r[1]) for r in given]

    def has_near(i, limit):
        return any(j != i and sets[i] and len(sets[i] & s) >= limit * len(sets[i] | s) for j, s in enumerate(sets))

    report = defaultdict(lambda: [0] * 6)
    for i, (row, (size, spans, _)) in enumerate(zip(given, plain_rest([r[1] for r in given], 100))):
        found = [1, len(re.findall(WORD, row[1] or "")), has_near(i, 0.9), has_near(i, 0.7),
                 sum(end - start for start, end in spans), size]
        report[row[3], row[2]] = [a + b for a, b in zip(report[row[3], row[2]], found)]
    return report


def test_report_equals_brute_force(spark):
    given = rows()[:-2]
    # Copies in capitals share no words; a long copy with one other word is near.
    given += [(100, prose(6, 200), "en", None, 0), (101, prose(6, 200).upper(), "en", None, 0),
              (102, prose(7, 200), None, None, 0), (103, prose(7, 200) + " more", None, None, 0),
              (104, None, "xx", "empty", 0), (105, "a b", "xx", "short", 0), (106, "a b", "xx", "short", 0)]
    want = plain_report(given)
    got = {(r.source, r.lang): r for r in corpus_quality(documents(spark, given)).collect()}
    assert got.keys() == want.keys()
    for key, (n, words, least, most, repeated, size) in want.items():
        row = got[key]
        assert (row.n_documents, row.n_words) == (n, words)
        assert least / n <= row.near_duplicate_share <= most / n
        assert row.repeated_byte_share == (pytest.approx(repeated / size) if size else None)


def test_private_characters_are_not_capitals(spark):
    """The second text is made up: a private character stands for each capital of the first."""
    text = prose(6, 200).upper()
    other = "".join(chr(0xE000 + ord(c) - ord("A")) if "A" <= c <= "Z" else c for c in text)
    row, = corpus_quality(documents(spark, [(1, text, "en", "a", 0), (2, other, "en", "a", 0)])).collect()
    assert row.near_duplicate_share == 0


def test_empty_corpus(spark):
    assert corpus_quality(documents(spark, [])).collect() == []
