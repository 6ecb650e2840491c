"""Removing passages that repeat anywhere in a corpus, by grouping windows of the text by hash.

Every passage of ``length`` bytes is a window. Equal windows are found in three steps, each of which
leaves out those that have become unique:

1. Windows are grouped by their smallest n-gram by hash. Neighbouring windows mostly share it,
   so one row stands for all of them, and few bytes move.
2. They are grouped by all text that those windows cover. Where it is equal, all are repeated.
3. Where only the smallest n-gram is equal, each window is compared by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from feedlines.session import shared_dir

#: Windows of one text handled at a time, which bounds the memory for long texts.
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPANS = "array<struct<start:long,end:long>>"


@lru_cache(2)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base % (1 << 64), np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Hashes:
    """Hashes of all stretches of some bytes, from sums that are computed once."""

    BYTES = np.random.default_rng(0).integers(0, 1 << 63, 256, np.uint64) * 2 + 1

    def __init__(self, data: np.ndarray):
        count = 1 << max(12, len(data).bit_length())
        self.back = _powers(pow(BASE, -1, 1 << 64), count)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.BYTES[data] * _powers(BASE, count)[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.back[:len(self.sums)][start]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(32)


def window_ranges(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ranges of neighbouring windows that share their smallest n-gram.

    Yields arrays (first digit, second digit, first window, last window), piece by piece.
    """
    gram = length // 2
    width = length - gram + 1
    for begin in range(0, len(data) - length + 1, PIECE):
        piece = np.frombuffer(data, np.uint8)[begin:begin + PIECE + length - 1]
        hashes, windows = Hashes(piece), len(piece) - length + 1
        grams = hashes.of(slice(None, -gram), slice(gram, None))
        # The smallest of each ``width`` neighbours: minima run forward and backward in blocks.
        # The place in the lower bits finds the leftmost one again.
        ranked = np.full(-(-len(grams) // width) * width, ~np.uint64(0))
        ranked[:len(grams)] = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
        blocks = ranked.reshape(-1, width)
        forward = np.minimum.accumulate(blocks, axis=1).ravel()
        backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        smallest = np.minimum(backward[:windows], forward[width - 1:width - 1 + windows])
        smallest = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(smallest, prepend=-1))
        last = np.append(first[1:], windows) - 1
        place = smallest[first]
        # Two equal stretches count as one digit only if the n-gram lies at the same place.
        covered = hashes.of(first, last + length) + (place - first).astype(np.uint64)
        yield grams[place], covered, first + begin, last + begin


def window_hashes(data: bytes, length: int, starts: np.ndarray) -> np.ndarray:
    """Hashes of the windows at ``starts``, which ascend."""
    found = [np.zeros(0, np.uint64)]
    while len(starts):
        begin = starts[0]
        near = np.searchsorted(starts, begin + PIECE)
        part = Hashes(np.frombuffer(data, np.uint8)[begin:starts[near - 1] + length])
        found.append(part.of(starts[:near] - begin, starts[:near] - begin + length))
        starts = starts[near:]
    return np.concatenate(found)


def _batch(schema: str, columns: list[list[np.ndarray]], rows: list[int], batch: pa.RecordBatch) -> pa.RecordBatch:
    """Arrays found for rows of a batch, beside the keys of those rows."""
    counts = [len(part) for part in columns[0]]
    owner = pa.array(np.repeat(np.array(rows, np.int64), counts))
    found = [np.concatenate([np.zeros(0, np.int64), *(c.view(np.int64) for c in column)]) for column in columns]
    return pa.RecordBatch.from_arrays(
        [batch["_id"].take(owner), batch["_text_hash"].take(owner), *map(pa.array, found)], schema.split())


def remove_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Each text without the bytes covered by a string of ``length`` bytes that occurs elsewhere.

    Texts are UTF-8 bytes, and null counts as empty. Strings don't cross texts. Every occurrence
    is removed, also of strings that overlap themselves, and all are judged on the input. Returns
    one row per input row, repeated rows included: the id, n_bytes, removed (spans of bytes, ends
    left out) and kept (the remaining bytes, which may cut a character). Ids are integers or null.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    # Ids may repeat with other texts, so a text's own hash belongs to its key.
    texts = docs.select(F.col(id_column).cast("long").alias("_given"), text.alias("_text")).select(
        F.coalesce("_given", F.lit(-1)).alias("_id"), F.xxhash64("_text").alias("_text_hash"),
        "_given", "_text")
    keys = ["_id", "_text_hash"]

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], [[], [], [], []]
            for row, data in enumerate(batch["_text"]):
                for found in window_ranges(data.as_py(), length):
                    rows.append(row)
                    for column, values in zip(columns, found):
                        column.append(values)
            yield _batch("_id _text_hash digit covered first last", columns, rows, batch)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], [[], [], []]
            for row, (data, ranges_left) in enumerate(zip(batch["_text"], batch["open"])):
                first, last, alone = (ranges_left.values.field(i).to_numpy() for i in range(3))
                order = np.argsort(first)
                first, counts = first[order], (last - first)[order] + 1
                starts = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                rows.append(row)
                for column, values in zip(columns, (
                        window_hashes(data.as_py(), length, starts), starts,
                        np.repeat(alone[order], counts).astype(np.int64))):
                    column.append(values)
            yield _batch("_id _text_hash digit first alone", columns, rows, batch)

    key_types = "_id long, _text_hash long, digit long"
    # Window functions hash the texts once; a join with the repeated digits would do so again.
    group = Window.partitionBy("digit")
    parts = texts.mapInArrow(ranges, f"{key_types}, covered long, first long, last long").withColumns({
        "_n": F.count("*").over(group),
        "mixed": F.min("covered").over(group) != F.max("covered").over(group)}).where("_n > 1").drop("_n").checkpoint()

    mixed = parts.where("mixed")
    stretches = mixed.groupBy("digit", "covered").agg(
        F.count("*").alias("_n"), F.min(F.struct(*keys, "first", "last")).alias("one"))
    equal = parts.where("NOT mixed").select(*keys, "first", "last").union(
        mixed.join(stretches.where("_n > 1"), ["digit", "covered"]).select(*keys, "first", "last"))

    # One of each different stretch is enough to compare with; only lone ones need an answer.
    still_open = stretches.select("one.*", (F.col("_n") == 1).cast("int").alias("alone")).groupBy(*keys).agg(
        F.collect_list(F.struct("first", "last", "alone")).alias("open"))
    single = texts.join(still_open, keys).mapInArrow(windows, f"{key_types}, first long, alone long")
    single = single.withColumn("_n", F.count("*").over(group)).where("alone = 1 AND _n > 1").select(
        *keys, "first", F.col("first").alias("last"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for data, found in zip(batch["_text"], batch["found"]):
                data = data.as_py()
                edges = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    first, last = (found.values.field(name).to_numpy() for name in ("first", "last"))
                    np.add.at(edges, first, 1)
                    np.add.at(edges, last + length, -1)
                gone = np.cumsum(edges) > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False))
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
                kept.append(np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes())
            yield pa.RecordBatch.from_arrays([
                batch["_given"], pa.array(sizes, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(kept, pa.binary())], [id_column, "n_bytes", "removed", "kept"])

    found = equal.union(single).groupBy(*keys).agg(F.collect_list(F.struct("first", "last")).alias("found"))
    return texts.join(found, keys, "left").mapInArrow(
        cut, f"{id_column} long, n_bytes long, removed {SPANS}, kept binary")
