import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlines.llm import language
from feedlines.llm.queries import document_languages
from tests.conftest import data_dir
from tests.llm.texts import documents, prose, rows, stored


def test_held_out_accuracy(spark):
    known = stored(spark, "sf0.1").select("doc_id", "lang")
    got = document_languages(spark, data_dir("sf0.1")).join(known, "doc_id").where("lang IS NOT NULL")
    right = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_texts_without_letters(spark):
    docs = documents(spark)
    model = language.learn_languages(docs)
    got = docs.select("text", language.predict_language(docs, model).alias("p")).select("text", "p.*").collect()
    assert len(got) == len(rows())
    for r in got:
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred in ("en", "fr")) == letters and (r.lang_pred == "und") != letters
        assert 0 <= r.score <= 1


def test_nothing_to_learn_from(spark):
    docs = documents(spark)
    model = language.learn_languages(docs.where("lang = 'xx'"))
    assert model.predict(["some text", None]) == (["und", "und"], [0.0, 0.0])


def test_numerals_are_not_letters():
    texts = ["some words", "autres mots", "more words here"]
    model = language.LanguageModel.learn(language.contained_runs(texts), ["en", "fr", "en"], 3, 1e-4)
    names, scores = model.predict(["½", "² ①", "12 ½ _", "Ⅷ", "½ word", "ª"])
    assert names[:4] == ["und"] * 4 and scores[:4] == [0.0] * 4 and "und" not in names[4:]


def test_scores_equal_plain_kernel_ridge_regression():
    texts = [prose(i, 12) for i in range(12)] + [prose(i, 12).upper().replace("A", "é") for i in range(12, 20)]
    labels, fresh = ["en"] * 12 + ["fr"] * 8, [prose(30, 9), prose(31, 20).replace("a", "é")]

    def kernel(one, other):
        total, start = 0.0, 0
        for slots in language.SLOTS:
            a, b = (set(np.flatnonzero(language.contained_runs([t])[0][start:start + slots])) for t in (one, other))
            total += len(a & b) / (len(a) * len(b)) ** 0.5 / len(language.SLOTS)
            start += slots
        return total + 1  # the constant feature

    share = np.array([1 / labels.count(label) for label in labels])
    known = np.array([[kernel(a, b) for b in texts] for a in texts])
    wanted = np.array([1.0 if label == "fr" else -1.0 for label in labels])
    weights = np.linalg.solve(share[:, None] * known + 0.1 * np.eye(len(texts)), share * wanted)
    plain = np.array([[kernel(a, b) for b in texts] for a in fresh]) @ weights
    names, scores = language.LanguageModel.learn(
        language.contained_runs(texts), labels, len(texts), 0.1).predict(fresh)
    assert names == ["fr" if margin > 0 else "en" for margin in plain]
    assert scores == pytest.approx((np.abs(plain) + 1) / 2, abs=1e-3)
