"""Near duplicates by SimHash: Golay-code keys bring close fingerprints together.

The perfect binary Golay code puts every 23-bit word within 3 bits of exactly one of its 4096
codewords. Decoding a word and its 23 one-bit changes gives one to six codewords, and two words
at most 2 bits apart always share one of them, for some word lies within one bit of both.

A 64-bit fingerprint is cut into three segments. Of two differing bits at least one segment gets
none, so equal segments, each joined with a shared codeword of the next segment, bring every
pair of close fingerprints together. The pairs are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from feedlines.llm.components import connected_components
from feedlines.session import shared_dir

#: Generator polynomial of the Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Keys with more fingerprints are linked by common neighbours instead of pair by pair.
MOST_PAIRED = 32
#: Shingles hashed into bits at a time, which bounds the memory that a long text takes.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles (XXH64, seed 42): the bits set in over half of them.

    Words are split at ASCII blanks and A-Z are lower-cased. A text with fewer words is one
    shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at:at + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, fp) for every row; ``fp`` is the fingerprint as a signed 64-bit integer."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(of_batches, "id long, fp long")


def _remainders(words: np.ndarray) -> np.ndarray:
    """Of each 23-bit word, divided by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << bit - 11, 0)
    return rest


def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """The remainders of all 12-bit upper parts, and by remainder the nearest codeword's change."""
    single = [1 << i for i in range(23)]
    errors = np.array(sorted({a | b | c for a in [0, *single] for b in [0, *single]
                              for c in [0, *single]}))
    change = np.zeros(1 << 11, np.int64)
    change[_remainders(errors)] = errors
    return _remainders(np.arange(1 << 12) << 11), change


def codeword_keys(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word, the codewords (by their upper 12 bits) within reach of it and of its
    one-bit changes: 24 columns, with -1 where a codeword came before."""
    upper, change = _decoder()
    near = words[:, None] ^ np.array([0, *(1 << i for i in range(23))])
    keys = (near ^ change[upper[near >> 11] ^ near & 0x7FF]) >> 11
    keys.sort(axis=1)
    keys[:, 1:][keys[:, 1:] == keys[:, :-1]] = -1
    return keys


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, fp = (batch.column(i).to_numpy() for i in (0, 1))
        parts = [fp.view(np.uint64) >> np.uint64(at) & np.uint64((1 << width) - 1)
                 for at, width in SEGMENTS]
        parts = [p.astype(np.int64) for p in parts]
        for i in range(3):
            near = codeword_keys(parts[(i + 1) % 3])
            row, column = np.nonzero(near >= 0)
            key = (i << 22 | parts[i][row]) << 12 | near[row, column]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(node[row]), pa.array(fp[row])], ["key", "node", "fp"])


def _meeting_points(max_bits: int) -> Column:
    """Values that two fingerprints ``fp`` share exactly if at most ``max_bits`` bits differ.

    For two bits: the fingerprint and its one-bit changes. For one: it without each bit in turn.
    """
    bits = F.sequence(F.lit(0), F.lit(63))
    if max_bits == 2:
        changed = F.transform(bits, lambda i: F.col("fp").bitwiseXOR(F.call_function(
            "shiftleft", F.lit(1).cast("long"), i)))
        return F.transform(F.array_append(changed, F.col("fp")), lambda p: F.struct(
            F.lit(0).alias("bit"), p.alias("rest")))
    return F.transform(bits, lambda i: F.struct(i.alias("bit"), F.col("fp").bitwiseAND(
        F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), i))).alias("rest")))


def close_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` bits apart.

    ``nodes`` has one row (node, fp) for each different fingerprint. Where at most
    ``MOST_PAIRED`` fingerprints share a key, every close pair is linked. Larger groups are
    linked through points that only close fingerprints share, at most 65 for each point; this
    connects the same fingerprints without comparing all pairs.
    """
    keyed = nodes.select("node", "fp").mapInArrow(_keyed, "key long, node long, fp long")
    shared = keyed.groupBy("key").agg(F.count("*").alias("sharing")).where("sharing > 1")
    keyed = keyed.join(shared, "key").checkpoint()

    few = keyed.where(F.col("sharing") <= MOST_PAIRED).drop("sharing")
    pairs = few.alias("x").join(few.alias("y"), (F.col("x.key") == F.col("y.key")) & (
        F.col("x.node") < F.col("y.node")) & (
        F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits))
    many = keyed.where(F.col("sharing") > MOST_PAIRED).select("node", "fp").distinct()
    met = many.select("node", F.explode(_meeting_points(max_bits)).alias("point"))
    meeting = met.groupBy("point").agg(F.min("node").alias("first"), F.count("*").alias("n"))
    stars = met.join(meeting.where("n > 1"), "point").where("node > first")
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).union(
        stars.select("first", "node")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    ``max_bits`` is 0, 1 or 2: the code keys guarantee no more. Returns one row per input row:
    the id, fingerprint (16 hex digits) and component_id, the smallest id of its group. Null and
    blank texts share fingerprint zero. Rows that repeat an id get a row each. Ids are integers;
    a null id takes part in the group of its fingerprint and can't name it. A fingerprint that only
    rows without an id have is linked with no other, and its component_id is null.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_column, text_column).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("id").alias("node"))
    if max_bits:
        # One id may come with several texts; links between its fingerprints then join them.
        groups = connected_components(close_links(nodes.where("node IS NOT NULL"), max_bits))
        nodes = nodes.join(groups, "node", "left").select(
            "fp", F.coalesce("component", "node").alias("node"))
    return prints.join(nodes, "fp").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("node").alias("component_id"))
