"""Ranked search by words: the best documents for each of a set of queries.

Scores are worked out term at a time. A query's terms are taken from the rarest to the most common,
and every document that holds one gets an accumulator for its score. Once all terms that are left
can't lift a new document to the kth score so far, no more accumulators are made; those that exist
are still brought to their exact score.

Every task ranks its own documents, in batches, and sends on at most ``k`` of each batch and query. A
batch's kth score is never above that of the whole corpus, so nothing is lost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from feedlines.session import shared_dir

#: Text of the queries that goes to every task at once; larger query sets take several passes.
BLOCK_BYTES = 4 << 20
#: Groups that the candidates of a query are dealt to before its final ranking.
SALTS = 32
_KEPT = bytes(range(0x80, 0x100)) + b"0123456789abcdefghijklmnopqrstuvwxyz"
#: Bytes of UTF-8 to those of terms: A-Z in lower case, a blank for every other ASCII sign.
FOLD = bytes(b if b in _KEPT else 0x20 for b in bytes(range(0x100)).lower())


def split_terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters, with only A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, counts) of every row: its number of terms, and those among ``numbers``."""
    sent = docs.sparkSession.sparkContext.broadcast(numbers)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            lengths, terms, counts, ends = [], [], [], [0]
            for text in batch.column(1):
                words = split_terms(text.as_py())
                held = Counter(words)
                shared = held.keys() & known.keys()
                lengths.append(len(words))
                terms += [known[t] for t in shared]
                counts += [held[t] for t in shared]
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], ["id", "n", "terms", "counts"])

    return docs.mapInArrow(index, "id long, n long, terms array<int>, counts array<long>").checkpoint()


class Postings:
    """One batch of documents by term: which hold it, and how much it adds to their scores."""

    def __init__(self, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 documents: int, words: int):
        # Long documents count less: 100 is the weight of one of average length.
        longness = 50 + 50 * lengths * documents // words
        holder = np.repeat(np.arange(len(lengths)), sizes)
        share = 1_000_000_000 * counts // (1000 * counts + 20 * longness[holder])
        order = np.argsort(terms, kind="stable")
        self.rows, self.terms = len(lengths), terms[order]
        self.holder, self.share = holder[order], share[order]

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Holders of a term and their shares."""
        first, last = np.searchsorted(self.terms, [term, term + 1])
        return self.holder[first:last], self.share[first:last]


def accumulate(postings: Postings, weighted: Sequence[tuple[int, int]], k: int) -> np.ndarray:
    """Scores of the documents for a query given as (weight, term), the rarest term first.

    Exact for the best ``k`` documents and all that tie with them. Others may be left at 0.
    """
    lists = [(weight, *postings.of(term)) for weight, term in weighted]
    bounds = [weight * int(share.max(initial=0)) for weight, _, share in lists]
    left = sum(bounds)
    scores = np.zeros(postings.rows, np.int64)
    survivors = None
    for (weight, holders, share), bound in zip(lists, bounds):
        if survivors is None and postings.rows >= k and left < np.partition(scores, -k)[-k]:
            survivors = scores > 0
        if survivors is not None:
            kept = survivors[holders]
            holders, share = holders[kept], share[kept]
        scores[holders] += weight * share
        left -= bound
    return scores


def _ranked(found: DataFrame, k: int, *groups: str) -> DataFrame:
    """The best ``k`` rows of each group with their rank: highest score first, then smallest id."""
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: item_id, rank, the document's id and score.

    ``queries`` has the columns item_id and text; ids are integers. Rows of one item_id form one
    query, also those without an id. A term counts once in a query. A document scores for each of
    its terms by how rare the term is in the corpus, how often the document holds it, and how long
    the document is, all in whole numbers. Documents without a shared term are left out, so a
    query without terms returns no row. Equal scores go by id; rows without an id come last, and
    rows that repeat an id are ranked one by one.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col("item_id").cast("long"), "text")
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        terms: dict[int | None, set[bytes]] = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms.setdefault(item, set()).update(split_terms(text))
        numbers = {term: i for i, term in enumerate(sorted(set().union(*terms.values())))}
        postings = _postings(rows, numbers)
        best = _best_of_batches(postings, {item: [numbers[t] for t in held] for item, held in terms.items()}, k)
        found = best if found is None else found.union(best)
    first = _ranked(found.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS))), k, "item_id", "salt")
    return _ranked(first.drop("salt", "rank"), k, "item_id").select(
        "item_id", "rank", F.col("id").alias(id_column), "score")


def _best_of_batches(postings: DataFrame, items: dict[int | None, list[int]], k: int) -> DataFrame:
    """(item_id, id, score) of the best ``k`` documents of each batch for every item."""
    documents, words = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(map(tuple, postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weights = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for term, n in held.items()}
    plan = {item: sorted(((weights[t], t) for t in terms if t in weights), reverse=True)
            for item, terms in items.items()}
    sent = postings.sparkSession.sparkContext.broadcast(plan)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sizes = np.diff(lists.offsets.to_numpy())
            index = Postings(batch.column(1).to_numpy(), sizes, lists.flatten().to_numpy(),
                             batch.column(3).flatten().to_numpy(), documents, max(words, 1))
            # Rows in order of their ids, those without one last.
            order = pc.sort_indices(batch.column(0)).to_numpy()
            for item, weighted in sent.value.items():
                scores = accumulate(index, weighted, k)[order]
                best = np.argsort(-scores, kind="stable")[:k]
                best = best[scores[best] > 0]
                yield pa.RecordBatch.from_arrays([
                    pa.array([item] * len(best), pa.int64()), batch.column(0).take(pa.array(order[best])),
                    pa.array(scores[best])], ["item_id", "id", "score"])

    return postings.mapInArrow(rank, "item_id long, id long, score long")
