"""Mixing sources to target weights, as a flow of words from documents to source quotas.

Documents are first added up by the set of sources they belong to. A document may be used up to
three times, and each repetition costs more than the one before. The cheapest flow that fills the
quotas says how many words each set of documents gives. Documents are then picked in a seeded
random order until that many words are taken.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from feedlines.session import shared_dir

#: Uses of one document at most.
MOST_USES = 3
#: Slices of the random order whose sizes are added up, to find where picking ends.
SLICES = 1 << 16

Source = str | None


def word_count(text: str | Column) -> Column:
    """Words of a text, split at ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: Sequence[Source]) -> list[float]:
    """Weights 1, 2, 3, 1, 2, 3, ... for sources in order."""
    return [1.0 + i % 3 for i in range(len(sources))]


def quotas(total: int, sizes: Sequence[int], weights: Sequence[float]) -> list[float]:
    """Words each source should give to a mix of ``total`` words.

    Shares follow the weights. A quota ends at ``MOST_USES`` times the source's size, and what is
    over goes to the others by weight, until none is above.
    """
    found, left, rest = [0.0] * len(sizes), float(total), set(range(len(sizes)))
    while rest:
        share = left / (sum(weights[i] for i in rest) or 1.0)
        full = {i for i in rest if share * weights[i] > MOST_USES * sizes[i]}
        for i in full or rest:
            found[i] = float(MOST_USES * sizes[i]) if full else share * weights[i]
        left -= sum(found[i] for i in full)
        rest = rest - full if full else set()
    return found


def _way(start: int, members: Sequence[Sequence[int]], holders: Sequence[Sequence[int]],
         sent: Sequence[dict[int, int]], need: Sequence[int]) -> list[tuple[int, int]]:
    """The shortest way from a group to an open quota, as steps (group, source); empty if none.

    A full source can hand back another group's words. That group takes the next step.
    """
    came: dict[int, tuple[int, int] | None] = {start: None}
    queue, seen = deque([start]), set()
    while queue:
        group = queue.popleft()
        for source in members[group]:
            if source in seen:
                continue
            seen.add(source)
            if need[source] > 0:
                steps, before = [(group, source)], came[group]
                while before:
                    steps.append(before)
                    before = came[before[0]]
                return steps[::-1]
            for other in holders[source]:
                if other not in came and sent[other][source] > 0:
                    came[other] = (group, source)
                    queue.append(other)
    return []


def cheapest_flow(members: Sequence[Sequence[int]], sizes: Sequence[int],
                  wanted: Sequence[float]) -> list[int]:
    """Words that each group of documents gives, at the least cost of repetition.

    ``members`` has the sources of each group, ``sizes`` its words, ``wanted`` the sources'
    quotas. Only repetition costs, and each further use costs more. So the cheapest flow fills
    the quotas from first uses as far as any way leads to one, then from second uses, and so on.
    """
    need, given = [round(words) for words in wanted], [0] * len(sizes)
    sent = [dict.fromkeys(sources, 0) for sources in members]
    holders: list[list[int]] = [[] for _ in need]
    for group, sources in enumerate(members):
        for source in sources:
            holders[source].append(group)
    for uses in range(1, MOST_USES + 1):
        for start, size in enumerate(sizes):
            while (room := uses * size - given[start]) > 0:
                way = _way(start, members, holders, sent, need)
                if not way:
                    break
                back = [(group, source) for (_, source), (group, _) in zip(way, way[1:])]
                words = min(room, need[way[-1][1]], *(sent[g][s] for g, s in back))
                for group, source in way:
                    sent[group][source] += words
                for group, source in back:
                    sent[group][source] -= words
                given[start] += words
                need[way[-1][1]] -= words
    return given


def mix_sources(docs: DataFrame, weights: Callable[[Sequence[Source]], Sequence[float]],
                seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """How many words of each document a mix of all sources takes.

    ``source_column`` is a string, or an array where documents belong to several sources. Sources
    are sorted by code point, null (also an empty or null array) last, and given to ``weights``.
    One total for each different set of sources comes to Spark's driver, so sources must be names
    of collections, not of documents.

    Returns one row per input row: the id, size in words, source_size and target (sums over the
    row's sources), uses (0 to 3) and taken, which is the size times the uses. What a set of documents
    gives differs from its flow by less than one document. Rows that repeat an id are separate
    documents and are picked together or nearly so. An empty table gives an empty mix.
    """
    shared_dir(docs.sparkSession)
    source = F.col(source_column)
    if docs.schema[source_column].dataType.typeName() != "array":
        source = F.array(source)
    source = F.array_sort(F.array_distinct(source))
    source = F.when(F.size(source) > 0, source).otherwise(F.array(F.lit(None).cast("string")))
    # The slice is the upper end of the order, so picking slice by slice follows the order.
    rows = docs.select(
        F.col(id_column).alias("id"), source.alias("sources"),
        F.to_json(source).alias("group"), word_count(text_column).alias("size"),
        F.xxhash64(F.lit(seed), id_column).alias("order")).withColumn(
        "slice", F.expr("cast(shiftrightunsigned(`order`, 48) as int)")).checkpoint()

    groups = rows.groupBy("group").agg(
        F.first("sources").alias("sources"), F.sum("size").alias("size")).orderBy("group").collect()
    names = sorted({s for g in groups for s in g["sources"]}, key=lambda s: (s is None, s or ""))
    members = [[names.index(s) for s in g["sources"]] for g in groups]
    sizes = [0] * len(names)
    for group, sources in zip(groups, members):
        for source in sources:
            sizes[source] += group["size"]
    targets = quotas(sum(g["size"] for g in groups), sizes, weights(names))
    flow = cheapest_flow(members, [g["size"] for g in groups], targets)

    plan = [(group["group"], sum(sizes[s] for s in sources), sum(targets[s] for s in sources),
             *divmod(words, max(1, group["size"])))
            for group, sources, words in zip(groups, members, flow)]
    plan = docs.sparkSession.createDataFrame(
        plan, "`group` string, source_size long, target double, uses long, more long")

    # Where the last, incomplete use ends: the first slice whose documents pass the words left.
    running = Window.partitionBy("group").orderBy("slice")
    slices = rows.groupBy("group", "slice").agg(F.sum("size").alias("words")).withColumn(
        "upto", F.sum("words").over(running))
    # One row for each set of sources, all of which came to Spark's driver above.
    ends = slices.join(F.broadcast(plan), "group").where("upto > more").groupBy("group").agg(
        F.min_by(F.struct("slice", (F.col("upto") - F.col("words")).alias("before")), "slice").alias("end"))
    plan = plan.join(ends, "group", "left")
    rows = rows.join(F.broadcast(plan), "group")
    in_last = F.coalesce(F.col("slice") == F.col("end.slice"), F.lit(False))
    upto = F.col("end.before") + F.sum("size").over(
        Window.partitionBy("group").orderBy("order", "id", "size").rowsBetween(
            Window.unboundedPreceding, 0))
    # A document counts where at least half of it lies before the end.
    edge = rows.where(in_last).withColumn("again", 2 * upto - F.col("size") <= 2 * F.col("more"))
    rest = rows.where(~in_last).withColumn(
        "again", F.coalesce(F.col("slice") < F.col("end.slice"), F.lit(False)))
    return rest.union(edge).withColumn("uses", F.col("uses") + F.col("again").cast("long")).select(
        F.col("id").alias(id_column), "size", "source_size", "target",
        (F.col("size") * F.col("uses")).alias("taken"), "uses")
