"""Conversations as a trie of shared prefixes.

Identical conversations collapse into one weighted sequence.  Sequences that another
one continues are told from the leaves by an anti-join, and each node of the trie sums
up the sequences that start with it.  No conversation, group of copies or subtree is
ever held by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffscope.llm.ordering import numbered
from staffscope.llm.tables import saved
from staffscope.session import work_dir

NODE = ["depth", "mark_a", "mark_b"]
BLOCK = 1024  # turns whose running values one task computes
NO_ENDS = hashlib.sha256(b"").hexdigest()


def ordered_turns(turns: DataFrame, folder: str) -> DataFrame:
    """``conv_id, position, role, text``: every turn with its place in its conversation from 0.

    Turns come in the order of ``turn``, nulls first.  Ties go by role and text.  A null role
    or text becomes empty, repeated rows stay, and rows without a ``conv_id`` are left out.
    """
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    keyed = said.withColumns({"role_start": F.substring("role", 1, 100), "text_start": F.substring("text", 1, 100), "said": F.xxhash64("role", "text")})
    order = [F.col("turn").asc_nulls_first(), F.col("role_start"), F.col("text_start"), F.col("said")]
    return numbered(keyed, "conv_id", order, folder).select("conv_id", "position", "role", "text")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every prefix of every conversation: its node, the node above and the code points before its last text.

    A node's marks are 128 bits that its turns and their places determine.
    """
    depth = (F.col("position") + 1).alias("depth")
    text = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    rows = turns.select("conv_id", depth, F.floor(F.col("position") / BLOCK).alias("block"), F.length("text").cast("long").alias("chars"), text.alias("said"))
    rows = rows.select("conv_id", "depth", "block", "chars", *(F.xxhash64(F.lit(m), "depth", "said").alias(f"turn_{m}") for m in "ab"))
    values = {"mark_a": F.bit_xor("turn_a"), "mark_b": F.bit_xor("turn_b"), "until": F.sum("chars")}
    running = Window.partitionBy("conv_id", "block").orderBy("depth")
    rows = rows.withColumns({name: value.over(running) for name, value in values.items()})
    # Only conversations longer than a block need the values of their earlier blocks.
    blocks = rows.groupBy("conv_id", "block").agg(*(value.alias(name) for name, value in
                                                    {"turn_a": F.bit_xor("turn_a"), "turn_b": F.bit_xor("turn_b"), "chars": F.sum("chars")}.items()))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("conv_id", "block", *(value.over(earlier).alias(f"past_{name}") for name, value in values.items())).where("block > 0")
    rows = rows.join(carried, ["conv_id", "block"], "left").withColumns(
        {m: F.col(m).bitwiseXOR(F.coalesce(f"past_{m}", F.lit(0))) for m in ("mark_a", "mark_b")} | {"until": F.col("until") + F.coalesce("past_until", F.lit(0))})
    rows = rows.select("conv_id", *NODE, (F.col("until") - F.col("chars")).alias("before"), "until",
                       *(F.col(f"mark_{m}").bitwiseXOR(F.col(f"turn_{m}")).alias(f"above_{m}") for m in "ab"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    return rows.unionByName(conversations.select("conv_id", *(zero.alias(c) for c in (*NODE, "before", "until")), *(none.alias(f"above_{m}") for m in "ab")))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's lists of ids, which follow each other in order."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield _ends(done)
    if node:
        yield _ends([(*node, digest.hexdigest())])


def _ends(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True)], [*NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without any turn.

    ``turns`` has the columns ``conv_id, turn, role, text``; see ``ordered_turns`` for odd
    rows.  ``conversations`` may list further ``conv_id`` that have no turns and end at
    the root.  Without any conversation there is no root and no row.

    Members of a node are the conversations that start with it.  Returns for each node
    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (of its subtree), ``saved_tokens`` (code points of text that
    the subtree stores once instead of once per member) and ``ends_sha256``, the digest of the
    ids, in order and joined by commas, of the members that end there.
    """
    folder = work_dir(turns.sparkSession, "conversation-trie")
    named = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        named = named.union(conversations.select(F.col("conv_id").cast("long")))
    prefixes = saved(_prefixes(ordered_turns(turns, folder), named.where("conv_id is not null").distinct()), folder, "prefixes")

    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE, "until")).alias("last")).select("conv_id", *(F.col(f"last.{c}").alias(c) for c in NODE), "last.until")
    sequences = saved(whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.max("until").alias("total")), folder, "sequences")
    lists = whole.groupBy(*NODE, F.shiftright("conv_id", 12).alias("part")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = (lists.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
            .mapInArrow(_hash_ends, "depth long, mark_a long, mark_b long, ends_sha256 string"))

    # The prefixes of one conversation stand for those of all its copies.
    weighted = prefixes.join(sequences.select("conv_id", F.col("depth").alias("length"), "copies", "total"), "conv_id")
    continued = weighted.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(continued, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # A conversation owns the nodes of which it is the smallest member: all of its own from some depth on.
    owned = weighted.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.min("before").alias("before")).groupBy("conv_id").agg(F.min("before").alias("owned_from"))
    every = F.col("copies") * (F.col("total") - F.col("before"))
    once = F.col("total") - F.greatest("before", F.coalesce("owned_from", "total"))
    nodes = (weighted.join(leaves, "conv_id", "left").join(owned, "conv_id", "left").drop("until")
             .withColumn("saved", every - once).groupBy(*NODE)
             .agg(F.min("conv_id").alias("conv_id"), F.max("above_a").alias("above_a"), F.max("above_b").alias("above_b"), F.sum("copies").alias("n_convs"),
                  F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    nodes = saved(nodes, folder, "nodes")
    above = [(F.col("depth") - 1).alias("depth"), F.col("above_a").alias("mark_a"), F.col("above_b").alias("mark_b")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("mark_a").alias("above_a"), F.col("mark_b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(children, NODE, "left").join(ends, NODE, "left").join(parents, ["depth", "above_a", "above_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
