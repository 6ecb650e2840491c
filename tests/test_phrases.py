import random
import re
import unicodedata
from collections import Counter

import pytest

from feedlines.functions.words import normalize_word
from feedlines.operators.phrases import frequent_phrases, longer_phrases


def plain(lines, one_in):
    counts = Counter()
    for line in lines:
        words = [w for w in map(normalize_word, re.findall(r"[^ \t\n\r\x0b\f]+", line)) if w]
        counts.update({tuple(words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1)})
    often = {p: n for p, n in counts.items() if n >= 2 and n * one_in >= len(lines)}

    def within(p, q):
        return len(p) < len(q) and any(q[i:i + len(p)] == p for i in range(len(q)))

    return sorted((" ".join(p), len(p), n) for p, n in often.items()
                  if not any(m == n and within(p, q) for q, m in often.items()))


@pytest.mark.parametrize("one_in", [1000, 20])
def test_phrases_equal_brute_force(spark, one_in):
    rng, words = random.Random(3), ["a", "B", "b,", "é", unicodedata.normalize("NFD", "É"), "...", "c", "日本", "x y"]
    fixed = " ".join(f"w{i}" for i in range(21))
    lines = ["".join(rng.choice(words) + rng.choice([" ", "\t", "  "]) for _ in range(rng.randint(0, 9))) for _ in range(120)]
    lines += [fixed + " a", "b " + fixed.upper(), fixed, fixed[:30], "", ""] * 2
    rng.shuffle(lines)
    got = frequent_phrases(spark.createDataFrame([(line,) for line in lines], "line string").repartition(3), one_in)
    assert sorted(map(tuple, got.collect())) == plain(lines, one_in) != []


def test_only_phrases_of_known_parts_are_counted():
    assert longer_phrases("a b c x b c d".split(), {"a", "b", "c"}, 1) == {("a b", 2), ("b c", 2)}
    assert longer_phrases("a b c d".split(), {"a b", "b c", "c d"}, 2) == {("a b c", 3), ("b c d", 3), ("a b c d", 4)}


def test_nothing_is_frequent(spark):
    for lines in ([], [("one two",), ("",)]):
        assert frequent_phrases(spark.createDataFrame(lines, "line string")).count() == 0
