"""Preference pairs as a shared prompt with two masked completions, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<turn:long,role:string,text:string>>"


def conversations_of(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its turns in order, from a table of single turns.

    Rows without a ``conv_id`` are left out.  Repeated rows count once.  Turns with
    equal numbers are ordered by role and text.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    return (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
            .agg(F.array_sort(F.collect_set(turn)).cast(TURNS).alias("turns")))


def preference_examples(pairs: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render ``pair_id, chosen, rejected`` (lists of turns) for preference training.

    Returns ``pair_id, n_common, prompt``, and for each side ``<side>`` (the rendered
    completion) and ``<side>_parts``: its text in order, cut into parts with
    ``trained``, which is true only for what ``trained_role`` says and the end mark
    after it.  The prompt holds the longest run of turns, from the start, that have
    equal roles and texts on both sides; it is never trained on.  A null list counts as
    an empty one, a null text as an empty text and a null role as "user".  Equal
    conversations have empty completions.
    """
    sides = pairs.select("pair_id", *(F.coalesce(F.col(s).cast(TURNS), F.array().cast(TURNS)).alias(s) for s in ("chosen", "rejected")))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(same, F.lit(False))
    common = sides.withColumn("n_common", F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int"))

    def after(side: str) -> Column:
        return F.slice(side, F.col("n_common") + 1, F.greatest(F.size(side) - F.col("n_common"), F.lit(0)))

    parts = common.select("pair_id", "n_common", _text(_parts(F.slice("chosen", F.lit(1), F.col("n_common")), trained_role)).alias("prompt"),
                          *(_parts(after(s), trained_role).alias(f"{s}_parts") for s in ("chosen", "rejected")))
    return parts.select("pair_id", "n_common", "prompt", _text(F.col("chosen_parts")).alias("chosen"), "chosen_parts",
                        _text(F.col("rejected_parts")).alias("rejected"), "rejected_parts")


def _parts(turns: Column, trained_role: str) -> Column:
    """Header and body of each turn."""

    def turn(t: Column) -> Column:
        role = F.coalesce(t["role"], F.lit("user"))
        return F.array(F.struct(F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("text"), F.lit(False).alias("trained")),
                       F.struct(F.concat(F.coalesce(t["text"], F.lit("")), F.lit("<|end|>\n")).alias("text"), (role == trained_role).alias("trained")))

    return F.flatten(F.transform(turns, turn))


def _text(parts: Column) -> Column:
    return F.array_join(parts["text"], "")
