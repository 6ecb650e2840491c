"""Near duplicates by HyperMinHash: small sketches find groups, whole sets of words confirm links.

A text's set of word runs is dealt to ``BUCKETS`` buckets by hash. Of each bucket's smallest hash, a
register keeps the number of leading zeros and the first bits after them. Registers of empty
buckets are filled from others, in an order that is the same for all texts, so that two sets agree
in a register about as often as they share a run.

Sets that agree in all registers of some band form clusters. Within a cluster, the agreement of two
sketches, less the agreement by chance, estimates the similarity. Pairs that may be similar enough
are then compared by their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from feedlines.llm.components import connected_components
from feedlines.session import shared_dir

#: Bands and registers in each. Two sets of similarity 0.85 miss each other in all of them once in
#: 200 million times.
BANDS, WIDTH = 60, 8
BUCKETS = BANDS * WIDTH
#: Bits that a register keeps after the leading zeros.
KEPT_BITS = 10
#: Standard deviations by which an estimate may fall short before a pair is given up.
DOUBT = 6
#: Texts, and bytes of text, of a cluster that one task compares with each other or with as many.
BLOCK_ROWS, BLOCK_BYTES = 1024, 8 << 20
#: Columns of the table of shared runs that are multiplied at a time.
BLOCK_RUNS = 1 << 13

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STARTS = np.array([-(-(i << 64) // BUCKETS) for i in range(BUCKETS)], np.uint64)
_rng = np.random.default_rng(85)
#: For each bucket, the order in which others fill it.
_FILLERS = np.array([_rng.permutation(BUCKETS) for _ in range(BUCKETS)])
_WEIGHTS = _rng.integers(0, 1 << 63, (BANDS, WIDTH), np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    """The values scattered over all 64 bits, one to one."""
    for shift in (32, 29):
        values = (values ^ values >> np.uint64(shift)) * _MIX
    return values ^ values >> np.uint64(32)


def shingles(text: str | None, length: int, fold_case: bool = True) -> np.ndarray:
    """The different runs of ``length`` words as sorted hashes.

    Words are split at ASCII blanks, with A-Z lower-cased if ``fold_case``. Fewer words form one run;
    none, no run.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = (data.lower() if fold_case else data).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    length = min(length, len(words))
    runs = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        runs = _mixed(runs + hashes[i:len(words) - length + 1 + i])
    return np.unique(runs)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set of sorted hashes that isn't empty: leading zeros and first bits by bucket."""
    first = np.searchsorted(hashes, _STARTS)
    full = first < np.append(first[1:], len(hashes))
    smallest = hashes[np.minimum(first, len(hashes) - 1)] * np.uint64(BUCKETS)  # its place in the bucket
    # A double holds the position of the leading one and the bits after it, side by side.
    found = smallest.astype(np.float64).view(np.int64) >> 52 - KEPT_BITS
    found = (found - (1023 << KEPT_BITS)).astype(np.uint16)
    for tries in (32, BUCKETS):
        empty = np.flatnonzero(~full)
        if not len(empty):
            break
        usable = full[_FILLERS[empty, :tries]]
        chosen = _FILLERS[empty, usable.argmax(axis=1)]
        filled = usable.any(axis=1)
        found[empty[filled]] = found[chosen[filled]]
        if filled.all():
            break
    return found


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One key for each band of a sketch."""
    return _mixed((sketch.reshape(BANDS, WIDTH).astype(np.uint64) * _WEIGHTS).sum(axis=1, dtype=np.uint64))


def _sketches(docs: DataFrame, shingle_words: int, fold_case: bool) -> DataFrame:
    """(id, key, n, bands) for each row of (id, text); equal sets have equal keys."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), shingle_words, fold_case) for text in batch.column(1)]
            bands = [band_keys(registers(s)).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array(map(len, sets), pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "key", "n", "bands"])

    return docs.mapInArrow(of_batches, "id long, key binary, n long, bands array<long>")


def _chance(sizes: np.ndarray) -> np.ndarray:
    """How often the registers of two sets without a common run agree, for all pairs of set sizes."""
    zeros = 2.0 ** -np.arange(64)
    filled = np.maximum(sizes[:, None] / BUCKETS, 1)
    share = np.exp(-filled * zeros / 2) - np.exp(-filled * zeros)  # smallest hash between zeros / 2 and zeros
    return share @ share.T / (1 << KEPT_BITS)


def similar_pairs(one: list[np.ndarray], other: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Places (in one, in other) of the sets that share ``percent`` of all their runs or more.

    Sketches rule out most pairs. The rest is counted exactly.
    """
    sets = one + other
    sizes = np.array([len(s) for s in sets])
    sketch = np.array([registers(s) for s in sets])
    chance = _chance(sizes)[:len(one), len(one):]
    agreed = np.array([(sketch[len(one):] == row).mean(axis=1) for row in sketch[:len(one)]])
    estimate = (agreed - chance) / (1 - chance)
    # Registers that fill others count several times, which leaves about half as many as runs.
    independent = np.minimum(np.minimum(sizes[:len(one), None], sizes[None, len(one):]), BUCKETS) / 2
    limit = percent / 100
    possible = estimate >= limit - DOUBT * np.sqrt(limit * (1 - limit) / independent)

    rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0)) + len(one)
    used = np.concatenate([rows, columns])
    if not len(used):
        return
    holder = np.repeat(np.arange(len(used)), sizes[used])
    runs, place, held = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True)
    number = np.cumsum(held > 1) - 1  # runs that only one set has can't be shared
    holder, place = holder[held[place] > 1], number[place[held[place] > 1]]
    order = np.argsort(place, kind="stable")
    holder, place = holder[order], place[order]
    shared = np.zeros((len(rows), len(columns)))
    for start in range(0, int((held > 1).sum()), BLOCK_RUNS):
        first, last = np.searchsorted(place, [start, start + BLOCK_RUNS])
        holds = np.zeros((len(used), BLOCK_RUNS), np.float32)
        holds[holder[first:last], place[first:last] - start] = 1
        shared += holds[:len(rows)] @ holds[len(rows):].T
    union = sizes[rows][:, None] + sizes[columns][None] - shared
    linked = (100 * shared >= percent * union) & possible[np.ix_(rows, columns - len(one))]
    for i, j in zip(*np.nonzero(linked)):
        yield int(rows[i]), int(columns[j] - len(one))


def _spanning(pairs: Iterator[tuple[int, int]], nodes: int) -> list[tuple[int, int]]:
    """The pairs without those whose ends earlier pairs connect."""
    root, kept = list(range(nodes)), []
    for a, b in pairs:
        ends = []
        for end in (a, b):
            while root[end] != end:
                root[end] = end = root[root[end]]
            ends.append(end)
        if ends[0] != ends[1]:
            root[ends[1]] = ends[0]
            kept.append((a, b))
    return kept


def _links(members: DataFrame, shingle_words: int, percent: int, fold_case: bool) -> DataFrame:
    """Links (a, b) that connect all similar texts of each cluster.

    ``members`` has the columns cluster, node and text. Texts of a large cluster are dealt to
    blocks. Each pair of blocks is a task's work of its own, which gives back a link for each node
    at most, however many pairs are similar.
    """
    size = members.groupBy("cluster").agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes"))
    blocks = size.select("cluster", F.ceil(F.greatest(
        F.col("rows") / BLOCK_ROWS, F.col("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = members.join(blocks, "cluster").withColumn("own", own).select(
        "cluster", "node", "text", "own", F.explode(every).alias("with")).select(
        "cluster", "node", "text", "own", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("other"))

    def compare(group: pa.Table) -> pa.Table:
        nodes, texts = group["node"].to_pylist(), group["text"].to_pylist()
        own, one, other = (group[name].to_numpy() for name in ("own", "one", "other"))
        sets = [shingles(text, shingle_words, fold_case) for text in texts]
        here, there = np.flatnonzero(own == one), np.flatnonzero(own == other)
        pairs = similar_pairs([sets[i] for i in here], [sets[i] for i in there], percent)
        kept = _spanning(((int(here[i]), int(there[j])) for i, j in pairs), len(nodes))
        return pa.table({"a": pa.array([nodes[i] for i, _ in kept], pa.int64()),
                         "b": pa.array([nodes[j] for _, j in kept], pa.int64())})

    return dealt.groupBy("cluster", "one", "other").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 85, id_column: str = "doc_id",
                    text_column: str = "text", fold_case: bool = True) -> DataFrame:
    """Groups of documents linked by sharing ``percent`` of the different word runs of both.

    Returns one row per input row: the id, n_shingles (different runs of ``shingle_words`` words),
    component_id (the smallest id of its group) and kept (whether that is its own id). A text with
    fewer words is one run. A-Z equal a-z unless ``fold_case`` is off. Null and blank texts have none and are linked with nothing. Ids are
    integers. Rows that repeat an id get a row each, and tie their groups together. A row without an
    id joins the group of an equal text that has one; else its component_id is null.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = _sketches(rows, shingle_words, fold_case).checkpoint()
    nodes = sketches.where("n > 0").groupBy("key").agg(F.min("id").alias("node"), F.first("bands").alias("bands"))
    named = nodes.where("node IS NOT NULL").select("node", F.explode("bands").alias("band"))
    shared = named.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    met = named.join(shared.where("first < last"), "band").select("first", "node").distinct()
    clusters = connected_components(met).withColumnRenamed("component", "cluster")
    members = rows.join(clusters, F.col("id") == F.col("node")).select(
        "cluster", "node", F.coalesce("text", F.lit("")).alias("text")).distinct()
    groups = connected_components(_links(members, shingle_words, percent, fold_case))
    named_groups = nodes.select("key", "node").join(groups, "node", "left").select(
        "key", F.coalesce("component", "node").alias("component"))
    found = sketches.select("id", "key", "n").join(named_groups, "key", "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
