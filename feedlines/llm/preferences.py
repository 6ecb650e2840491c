"""Preference pairs for training: one shared prompt, two completions, and what to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: How a turn is written, as (before the role, before the text, after the text).
TURN_MARKS = ("<|im_start|>", "\n", "<|im_end|>\n")


def _conversations(turns: DataFrame, id_column: str, name: str) -> DataFrame:
    """One row per conversation with its turns in order."""
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_list(said))
    return turns.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("_id")).agg(
        F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias(name))


def _written(turns: Column) -> Column:
    before, between, after = TURN_MARKS
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(before), t["role"], F.lit(between), t["text"], F.lit(after))), "")


def _learned(turns: Column, role: str) -> Column:
    """Where a completion's loss counts: the text and end mark of the role's own turns.

    Spans are in characters of the completion, with the end left out.
    """
    before, between, after = TURN_MARKS
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        text = done["at"] + F.length(turn["role"]) + len(before + between)
        end = text + F.length(turn["text"]) + len(after)
        span = F.struct(text.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(
            turn["role"] == role, F.array_append(done["spans"], span)).otherwise(
            done["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_column: str = "conv_id",
                       learn_from: str = "assistant") -> DataFrame:
    """Prompt and completions of each pair of a chosen and a rejected conversation.

    Both tables have a row per turn (id, turn, role, text) and are paired by id. The longest
    common run of first turns, equal in role and text, is written once as the prompt. What follows
    in each conversation is its completion, masked but for the spans to learn from.

    Returns a row for each id: prompt, prompt_turns, chosen, chosen_spans, rejected, rejected_spans
    and usable, which says whether both completions have something to learn and differ. An id in one
    table only is paired with an empty conversation. Null roles and texts count as empty; turns with
    equal or null numbers are ordered by role and text, null numbers first; null ids are left out.
    """
    pairs = _conversations(chosen, id_column, "_chosen").join(
        _conversations(rejected, id_column, "_rejected"), "_id", "full")
    nothing = F.array().cast("array<struct<role:string,text:string>>")
    pairs = pairs.select("_id", *(F.coalesce(c, nothing).alias(c) for c in ("_chosen", "_rejected")))
    same = F.zip_with("_chosen", "_rejected", lambda a, b: a.isNotNull() & b.isNotNull() & (a == b))
    differs = F.array_position(F.transform(same, lambda s: F.coalesce(s, F.lit(False))), F.lit(False))
    pairs = pairs.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(
        F.size("_chosen")).cast("int"))

    def after_prompt(turns: str) -> Column:
        return F.slice(turns, F.col("prompt_turns") + 1, F.size(turns))

    pairs = pairs.select("_id", "prompt_turns",
                         F.slice("_chosen", F.lit(1), F.col("prompt_turns")).alias("_prompt"),
                         after_prompt("_chosen").alias("_chosen"),
                         after_prompt("_rejected").alias("_rejected"))
    return pairs.select(
        F.col("_id").alias(id_column), _written(F.col("_prompt")).alias("prompt"), "prompt_turns",
        _written(F.col("_chosen")).alias("chosen"),
        _learned(F.col("_chosen"), learn_from).alias("chosen_spans"),
        _written(F.col("_rejected")).alias("rejected"),
        _learned(F.col("_rejected"), learn_from).alias("rejected_spans")).withColumn(
        "usable", (F.size("chosen_spans") > 0) & (F.size("rejected_spans") > 0) & (
            F.col("chosen") != F.col("rejected")))
