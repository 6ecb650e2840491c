"""Finding benchmark passages in a corpus by greedy string tiling, even when they are reordered.

Documents and test items that share a run of words are compared. Their longest common run is
marked in both, then the longest among the words left, and so on. The marked share of the item
decides. Each search is by running Karp-Rabin: hashes of all runs of one length, found in one go
and then extended, with shorter lengths once no run is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Characters of scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Han.
SPACELESS = ("\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0edf\u1000-\u1049\u1050-\u109f\u1780-\u17d3\u3005-\u3007"
             "\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f"
             "\U00020000-\U0003ffff")
WORD, ANY_WORD = re.compile(r"\w+"), re.compile(f"[{SPACELESS}]|[^\\W{SPACELESS}]+")
HAS_SPACELESS = re.compile(f"[{SPACELESS}]")
#: Hash base and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Text of the benchmark that goes to every task at once; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` word numbers."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    steps = np.full(len(words), BASE, np.uint64)
    steps[0] = 1
    back = np.full(len(words), INVERSE, np.uint64)
    back[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        (words.astype(np.uint64) + np.uint64(2)) * np.cumprod(steps), dtype=np.uint64)])
    hashes = (sums[length:] - sums[:-length]) * np.cumprod(back)[:len(words) - length + 1]
    return hashes ^ hashes >> np.uint64(31)


def _open_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Starts of the runs of ``length`` words without a negative one."""
    closed = np.concatenate([[0], np.cumsum(words < 0)])
    return np.flatnonzero(closed[length:] == closed[:-length])


def _common_runs(item: np.ndarray, text: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Common runs of at least ``length`` unmarked words, longest first: (-words, in item, in text).

    Marked words are negative and equal nothing.
    """
    here, there = _open_runs(item, length), _open_runs(text, length)
    if not len(here) or not len(there):
        return []
    places: dict[int, list[int]] = {}
    for i, key in zip(here.tolist(), run_hashes(item, length)[here].tolist()):
        places.setdefault(key, []).append(i)
    keys = run_hashes(text, length)
    found = set()
    for j in there[np.isin(keys[there], np.fromiter(places, np.uint64))].tolist():
        for i in places[int(keys[j])]:
            if i and j and item[i - 1] == text[j - 1] >= 0:
                continue  # part of a run that began before
            size = min(len(item) - i, len(text) - j)
            equal = (item[i:i + size] == text[j:j + size]) & (item[i:i + size] >= 0)
            size = size if equal.all() else int(equal.argmin())
            if size >= length:
                found.add((-size, i, j))
    return sorted(found)


def tile(item: Sequence[int], text: Sequence[int], shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (in item, in text, words) of two sequences of word numbers, longest first."""
    item, text = np.array(item, np.int64), np.array(text, np.int64)
    tiles, length = [], len(item)
    while length >= shortest:
        runs, marked = _common_runs(item, text, length), False
        for size, i, j in runs:
            if (item[i:i - size] < 0).any() or (text[j:j - size] < 0).any():
                break  # what is left of this run may be shorter than others: search again
            tiles.append((i, j, -size))
            item[i:i - size], text[j:j - size], marked = -1, -1, True
        if not marked:
            length = length // 2 if length > 2 * shortest else length - 1 if length == shortest else shortest
    return tiles


def split_words(text: str) -> list[str]:
    """Lower-case words; each character is one in scripts without spaces."""
    plain = text.isascii() or not HAS_SPACELESS.search(text)
    return (WORD if plain else ANY_WORD).findall(text.lower())


class Seeds:
    """Where each run of ``length`` words occurs in the items, by its hash."""

    def __init__(self, items: dict[int, np.ndarray], length: int):
        self.length = length
        hashes = [run_hashes(words, length) for words in items.values()]
        keys = np.concatenate(hashes)
        owner = np.repeat(np.fromiter(items, np.int64), [len(h) for h in hashes])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner = keys[order], owner[order]
        self.place = np.concatenate([np.arange(len(h)) for h in hashes])[order]
        self.hint = np.zeros(1 << 20, bool)
        self.hint[self.keys & np.uint64(0xFFFFF)] = True

    def shared_with(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Items that share runs with the text: (item, places of the runs in it)."""
        there = run_hashes(words, self.length)
        there = np.unique(there[self.hint[there & np.uint64(0xFFFFF)]])
        first, last = (np.searchsorted(self.keys, there, side) for side in ("left", "right"))
        hits = np.concatenate([np.zeros(0, np.int64), *(
            np.arange(a, b) for a, b in zip(first, last) if a < b)]).astype(np.int64)
        for owner in np.unique(self.owner[hits]).tolist():
            yield owner, self.place[hits[self.owner[hits] == owner]]


class Benchmark:
    """The items of one block, with the runs of words that lead from a document to them.

    An item of fewer than ``shortest`` words is itself the shortest run.
    """

    def __init__(self, items: Sequence[tuple[int, str]], shortest: int):
        self.ids = [i for i, _ in items]
        self.numbers: dict[str, int] = {}
        self.words = [np.array([self.numbers.setdefault(w, len(self.numbers))
                                for w in split_words(t)], np.int64) for _, t in items]
        by_length: dict[int, dict[int, np.ndarray]] = {}
        for i, words in enumerate(self.words):
            if len(words):
                by_length.setdefault(min(len(words), shortest), {})[i] = words
        self.seeds = [Seeds(some, length) for length, some in by_length.items()]

    def matches(self, text: str, coverage: float) -> Iterator[tuple[int, float, list]]:
        """Items with at least ``coverage`` of their words in the text: (id, coverage, tiles)."""
        words = split_words(text)
        words = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        for seeds in self.seeds:
            for owner, places in seeds.shared_with(words):
                item = self.words[owner]
                seeded = np.zeros(len(item), bool)
                for i in places:
                    seeded[i:i + seeds.length] = True
                if seeded.mean() >= coverage:  # tiles can't cover more than the seeds do
                    tiles = tile(item, words, seeds.length)
                    covered = sum(size for _, _, size in tiles) / len(item)
                    if covered >= coverage:
                        yield self.ids[owner], covered, tiles


def find_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = 5, coverage: float = 0.8,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents that hold ``coverage`` or more of a test item, in common runs of ``shortest`` words.

    ``benchmark`` has the columns item_id and text. Words are runs of letters, digits and
    underscores in lower case, so case and punctuation don't matter; in scripts without spaces each
    character is a word. Items shorter than ``shortest`` words are found where they occur whole, so
    an item of one common word matches many documents. Null and empty texts match nothing.

    Returns a row for each pair: the document's id, item_id, coverage and tiles (where each run
    starts in the item and in the document, and its words). Repeated rows give repeated pairs.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = (f"{id_column} {rows.schema['id'].dataType.simpleString()}, item_id long, coverage double, "
              "tiles array<struct<in_item:int,in_text:int,words:int>>")
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(Benchmark([tuple(r) for r in part], shortest))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, items_found, covered, tiles = [], [], [], []
                for row, text in enumerate(batch.column(1)):
                    for item, share, runs in sent.value.matches(text.as_py() or "", coverage):
                        ids.append(row)
                        items_found.append(item)
                        covered.append(share)
                        tiles.append([dict(zip(("in_item", "in_text", "words"), run)) for run in runs])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(ids, pa.int64())), pa.array(items_found, pa.int64()),
                    pa.array(covered, pa.float64()), pa.array(tiles, pa.list_(pa.struct([
                        ("in_item", pa.int32()), ("in_text", pa.int32()), ("words", pa.int32())])))],
                    [id_column, "item_id", "coverage", "tiles"])

        pairs = rows.mapInArrow(search, schema)
        found = pairs if found is None else found.union(pairs)
    return found
