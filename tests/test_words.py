"""The JVM fold of ASCII words agrees with the Python normaliser on every ASCII word."""

import random

from pyspark.sql import functions as F

from feedlines.functions.words import is_ascii, normalize_ascii_word, normalize_word


def test_ascii_fold_matches_python_normaliser(spark):
    rng = random.Random(7)
    singles = [chr(c) for c in range(128)]
    mixed = ["".join(rng.choice(singles) for _ in range(rng.randint(1, 8))) for _ in range(3000)]
    edges = ["...Hello!!", "(x)", "_id_", "a.b", "--", "$5", "<tag>", "x~", "`q`", "O'Neil,"]
    words = singles + mixed + edges
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = df.select("word", is_ascii(F.col("word")).alias("ascii"),
                    normalize_ascii_word(F.col("word")).alias("folded")).collect()
    assert all(r.ascii for r in got)
    assert {r.word: r.folded for r in got} == {w: normalize_word(w) for w in words}


def test_non_ascii_words_are_recognised(spark):
    df = spark.createDataFrame([("café",), ("naïve",), ("\u00a0x",), ("plain",)], "word string")
    flags = {r.word: r.a for r in df.select("word", is_ascii(F.col("word")).alias("a")).collect()}
    assert flags == {"café": False, "naïve": False, "\u00a0x": False, "plain": True}
