"""Finding credentials in text: known shapes, and strings too random to be words.

Everything here is built from Spark's own functions, so texts never leave the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

#: Known shapes: a pattern, the group whose length counts, and its least length.
SHAPES = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),  # shorter runs would be dropped anyway
}
#: Strings that may be random, and how many characters the entropy is measured over.
CANDIDATE, WINDOW = r"[A-Za-z0-9+/_=-]{20,}", 20
#: Runs without the separators that join paths, names and settings.
PART = r"[A-Za-z0-9]{20,}"
#: Character classes, tried in order, with the bits a character that a random string exceeds.
#: At most one in a hundred random strings of ``WINDOW`` characters has less. The exceptions are
#: letters in one case, where long words reach as much as many random strings, and joined strings
#: in one case, which are mostly addresses and names; their parts are judged by themselves.
CLASSES = ((r"^[0-9]+$", 2.3), (r"^[0-9A-Fa-f]+$", 2.7), (r"^(?=[A-Za-z]+$)(?=.*[a-z][A-Z])", 3.55),
           (r"^[A-Za-z]+$", 3.75), (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.45),
           (r"^(?=.*[0-9])[A-Za-z0-9]+$", 3.1), (r"^(?=.*[0-9])(?=.*[A-Za-z])", 3.7))
#: Harmless parts of a string: placeholders, and the alphabet or digits in order. An underscore
#: ties a placeholder to what it names, other separators end it.
ALLOWED = (r"(?i)(?<![a-z0-9_])[a-z0-9_]*?(?:example|sample|dummy|placeholder|changeme|xxxx|abcdefgh"
           r"|0123456789|1234567890)[a-z0-9_]*")


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def _spans(found: Column, between: Column) -> Column:
    """Start and end of each match, from the matches and the texts between them."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    gaps = F.slice(between, F.lit(1), F.size(found))

    def add(done: Column, pair: Column) -> Column:
        begins = done["at"] + F.length(pair["gap"])
        ends = begins + F.length(pair["match"])
        return F.struct(ends.alias("at"), F.array_append(
            done["spans"], F.struct(begins.alias("start"), ends.alias("end"))).alias("spans"))

    pairs = F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return F.aggregate(pairs, start, add, lambda done: done["spans"])


def _blocks(string: Column) -> Column:
    """The string in short pieces that together hold every ``WINDOW`` characters in a row.

    Each piece ends with the first characters of the next.
    """
    def joined(pieces: Column) -> Column:
        return F.zip_with(pieces, F.slice(pieces, F.lit(2), F.size(pieces)), lambda piece, following: F.concat(
            piece, F.coalesce(F.left(following, F.lit(WINDOW - 1)), F.lit(""))))

    return F.get(F.transform(F.array(_matches(string, ".{1,80}")), joined), F.lit(0))


def _window_entropy(block: Column) -> Column:
    """The highest Shannon entropy of any ``WINDOW`` characters in a row, in bits a character.

    The window moves one character at a time. Only the counts of the character that enters and of
    the one that leaves change, and with them the sum of n log2 n. A count takes 5 bits, and a number
    holds those of 12 ASCII characters.
    """
    def place(character: Column) -> Column:
        code = F.ascii(character)
        return F.struct((code / 12).cast("int").alias("slot"), F.call_function(
            "shiftleft", F.lit(1).cast("long"), (code % 12) * 5).alias("unit"))

    def count(counts: Column, at: Column) -> Column:
        return F.call_function("div", F.get(counts, at["slot"]), at["unit"]).bitwiseAND(31)

    terms = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)))

    def term(n: Column) -> Column:
        return F.get(terms, n.cast("int"))

    def move(state: Column, step: Column) -> Column:
        enters, leaves, full = step["enters"], step["leaves"], step["leaves"].isNotNull()
        more = count(state["counts"], enters)
        less = count(state["counts"], leaves) + (enters == leaves).cast("int")
        total = state["total"] + term(more + 1) - term(more) - F.when(full, term(less) - term(less - 1)).otherwise(0.0)
        counts = F.transform(state["counts"], lambda n, slot: n + F.when(
            slot == enters["slot"], enters["unit"]).otherwise(0) - F.when(
            full & (slot == leaves["slot"]), leaves["unit"]).otherwise(0))
        return F.struct(counts.alias("counts"), total.alias("total"), (state["seen"] + 1).alias("seen"), F.when(
            state["seen"] >= WINDOW - 1, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    def highest(places: Column) -> Column:
        left = F.concat(F.transform(F.sequence(F.lit(1), F.lit(WINDOW)), lambda _: F.when(
            F.lit(False), F.get(places, F.lit(0)))), places)
        steps = F.zip_with(places, F.slice(left, F.lit(1), F.size(places)), lambda enters, leaves: F.struct(
            enters.alias("enters"), leaves.alias("leaves")))
        start = F.struct(F.array_repeat(F.lit(0).cast("long"), 11).alias("counts"), F.lit(0.0).alias("total"),
                         F.lit(0).alias("seen"), F.lit(float(WINDOW * WINDOW)).alias("least"))
        return F.aggregate(steps, start, move, lambda state: F.greatest(
            F.lit(0.0), F.log2(F.lit(float(WINDOW))) - state["least"] / WINDOW))

    return F.get(F.transform(F.array(F.transform(F.split(block, ""), place)), highest), F.lit(0))


def highest_entropy(string: Column) -> Column:
    """The highest entropy of any ``WINDOW`` characters in a row. ASCII strings only."""
    return F.array_max(F.transform(_blocks(string), _window_entropy))


def _exceeds_words(string: Column) -> Column:
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        limit = F.when(string.rlike(pattern), bits).otherwise(limit)
    return F.exists(F.array(F.coalesce(limit, F.lit(float(WINDOW)))), lambda bits: F.exists(
        _blocks(string), lambda block: _window_entropy(block) >= bits))


def _looks_random(string: Column) -> Column:
    """Whether the string, or a part of it, is random once its harmless parts are left out."""
    rest = F.regexp_replace(string, ALLOWED, " ")
    return F.exists(F.array_union(_matches(rest, CANDIDATE), _matches(rest, PART)), _exceeds_words)


def _judge(kind: str, number: int, least: int) -> Callable[[Column, Column], Column]:
    """Makes a match a finding of its kind, or null where it is too short or too orderly."""
    def judge(span: Column, string: Column) -> Column:
        holds = _looks_random(string) if kind == "entropy" else F.length(string) >= least
        return F.when(holds, F.struct(
            span["start"].alias("start"), F.lit(number).alias("kind"), span["end"].alias("end")))
    return judge


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, secrets) for every row: an array of (start, kind, end), in order.

    Positions are in characters, with the end left out. ``kind`` is the place in
    ``[*SHAPES, "entropy"]``. Matches of one kind never overlap; different kinds may. Null counts
    as empty text. The allow list concerns only the random strings, not the known shapes.
    """
    kinds = {**SHAPES, "entropy": (CANDIDATE, 0, WINDOW)}
    rows = docs.select(F.col(id_column).alias("_id"), F.coalesce(text_column, F.lit("")).alias("_text"))
    rows = rows.select("*", *(_matches(F.col("_text"), p).alias(k) for k, (p, _, _) in kinds.items()))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    found = []
    for number, (kind, (pattern, group, least)) in enumerate(kinds.items()):
        strings = _matches(F.col("_text"), pattern, group) if group else F.col(kind)
        judged = F.zip_with(_spans(F.col(kind), F.split("_text", pattern, -1)), strings,
                            _judge(kind, number, least))
        found.append(F.when(F.size(kind) > 0, F.filter(judged, F.isnotnull)).otherwise(none))
    return rows.select(F.col("_id").alias(id_column), F.array_sort(F.concat(*found)).alias("secrets"))
