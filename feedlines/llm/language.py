"""Telling the language of a text with string kernels.

The kernel of two texts counts the runs of one, two and three characters that both contain, each
length scaled to 1 for equal texts. Some labelled texts serve as landmarks (Nyström): a text is
described by its kernel values with them. Kernel ridge regression then learns one score for each
language against the rest. Texts are scored in batches by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Slots for the runs of one, two and three characters; runs are hashed into them.
SLOTS = (1 << 9, 1 << 12, 1 << 13)
#: Texts described at a time, which bounds the memory of a batch.
BATCH = 256
UNKNOWN = "und"


def contained_runs(texts: list[str]) -> np.ndarray:
    """For each text, which runs of characters it contains: one row of 0 and 1 each."""
    found = np.zeros((len(texts), sum(SLOTS)), np.uint8)
    for row, text in zip(found, texts):
        signs = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        runs, start = signs.astype(np.uint64), 0
        for length, slots in enumerate(SLOTS, 1):
            if length > 1:
                runs = runs[:-1] * np.uint64(1 << 21) + signs[length - 1:]
            places = runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - slots.bit_length())
            row[start + places.astype(np.int64)] = 1
            start += slots
            if len(runs) < 2:
                break
    return found


def _scaled(found: np.ndarray) -> np.ndarray:
    """Scaled so that the product of two rows is the mean of their kernels by length."""
    scaled, start = found.astype(np.float32), 0
    for slots in SLOTS:
        part = scaled[:, start:start + slots]
        part /= np.sqrt(np.maximum(part.sum(axis=1, keepdims=True), 1) * len(SLOTS))
        start += slots
    return scaled


@dataclass
class LanguageModel:
    """Landmarks, and the weights of their kernel values for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def learn(cls, found: np.ndarray, labels: list[str], landmarks: int, ridge: float) -> LanguageModel:
        """From rows of ``contained_runs`` and their languages; the first rows are the landmarks."""
        languages = sorted(set(labels))
        texts = _scaled(found)
        marks = texts[:landmarks]
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
        sound = values > 1e-6 * values.max()
        basis = vectors[:, sound] / np.sqrt(values[sound])
        known = np.hstack([(texts @ marks.T) @ basis, np.ones((len(texts), 1))])
        wanted = np.where(np.array(labels)[:, None] == np.array(languages)[None], 1.0, -1.0)
        # Each language counts the same, however many texts it has.
        share = np.array([1 / labels.count(label) for label in labels])[:, None]
        weights = np.linalg.solve(known.T @ (known * share) + ridge * np.eye(known.shape[1]),
                                  known.T @ (wanted * share))
        return cls(languages, marks, np.vstack([basis @ weights[:-1], weights[-1:]]).astype(np.float32))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; 'und' and 0 where it has no letters."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        rows = [i for i, text in enumerate(texts) if any(map(str.isalpha, text or ""))]
        for at in range(0, len(rows) if self.languages else 0, BATCH):
            part = rows[at:at + BATCH]
            kernel = _scaled(contained_runs([texts[i] for i in part])) @ self.landmarks.T
            margins = kernel @ self.weights[:-1] + self.weights[-1]
            for i, margin in zip(part, margins):
                best = int(margin.argmax())
                names[i], scores[i] = self.languages[best], float(np.clip((margin[best] + 1) / 2, 0, 1))
        return names, scores


def learn_languages(labelled: DataFrame, landmarks: int = 256, per_language: int = 400,
                    most: int = 4000, ridge: float = 1e-4, id_column: str = "doc_id",
                    text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Learn from a sample of the labelled rows: up to ``per_language`` each and ``most`` in all.

    Rows are sampled in the order of their hashed ids, so reruns agree. Rows without a text, a
    letter or a language are left out. With no rows left, every text is 'und'. At most ``most``
    rows of 0 and 1, packed into bits, come to Spark's driver, also where many rows share an id.
    """
    ids = labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).rlike(r"\p{L}")).select(
        F.col(id_column).alias("_id"), F.col(lang_column).alias("_lang"), F.xxhash64(id_column).alias("_order"))
    turn = F.row_number().over(Window.partitionBy("_lang").orderBy("_order", "_id"))
    ids = ids.withColumn("_turn", turn).where(F.col("_turn") <= per_language).orderBy(
        "_turn", "_lang").limit(most)
    # The sample is bounded by ``most``, so every task can hold its ids.
    sample = labelled.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(
        F.broadcast(ids), "_id").select("_turn", "_lang", "_text")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, BATCH) for i in range(0, batch.num_rows, BATCH)):
                found = np.packbits(contained_runs([t or "" for t in part.column(2).to_pylist()]), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([f.tobytes() for f in found], pa.binary())],
                    ["turn", "lang", "found"])

    # A sampled id may stand for many rows; one of them is enough.
    sample = sample.mapInArrow(described, "turn int, lang string, found binary").groupBy(
        "turn", "lang").agg(F.max("found"))
    rows = sorted(map(tuple, sample.collect()))
    if not rows:
        return LanguageModel([], np.zeros((0, sum(SLOTS)), np.float32), np.zeros((1, 0), np.float32))
    found = np.unpackbits(np.frombuffer(b"".join(bytes(r[2]) for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    return LanguageModel.learn(found, [r[1] for r in rows], landmarks, ridge)


def predict_language(docs: DataFrame, model: LanguageModel, text: str | Column = "text") -> Column:
    """A struct of lang_pred and score for each text of ``docs``; see ``LanguageModel.predict``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = sent.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    return predicted(text)
