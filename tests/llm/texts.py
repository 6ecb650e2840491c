"""Small made-up texts for the tests, with the odd cases every job must take."""

import random

from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 8))) for _ in range(words))


def rows() -> list[tuple]:
    long_text, shared = prose(1, 3000), prose(2, 60)
    texts = [None, "", " \t\n ", "word", "Two words", long_text, long_text.upper(), shared, shared,
             prose(3, 50) + " " + shared + " " + prose(4, 50), shared + " end", "aaaa" * 200,
             "é" * 150 + shared, "日本語 " * 120, "ÀB àb", "àB ÀB", prose(5, 100), prose(5, 100) + " x",
             "a\x0bb\x1fc\u00a0d\x85e"]
    made = [(i * 7 % 50, t, ("en", "fr", None)[i % 3], ("s1", "s2", None, "é")[i % 4], 0)
            for i, t in enumerate(texts)]
    return made + [made[7], made[5]]  # whole rows twice


def documents(spark, rows_given=None):
    return spark.createDataFrame(rows() if rows_given is None else rows_given, SCHEMA).repartition(3)


def stored(spark, scale: str):
    return spark.read.parquet(f"{data_dir(scale)}/documents.parquet")


def all_of(frame) -> list[dict]:
    return [r.asDict(recursive=True) for r in frame.collect()]
