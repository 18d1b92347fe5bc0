"""A dataset manifest: one digest over all documents, and a proof for each of them.

The documents of a source are the leaves of a tree whose nodes hash up to 16 children
each; the trees' tops are in turn the leaves of the tree that gives the root.  To check a
received document, its leaf is hashed anew and folded upwards: a parent keeps a copy of its
hash state from before each child, so that only the replaced child and the siblings to
its right are hashed again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.llm.ordering import numbered
from staffscope.llm.tables import saved
from staffscope.session import work_dir

WIDTH = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _climb(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The levels of all trees up to their tops, from ``tree, position, size, digest``.

    Each level holds the runs of up to 16 nodes that share a parent: ``tree, position``
    of the parent, ``size`` of the level below, ``children`` and the parent's ``digest``.
    The top of a tree passes unchanged through further levels.
    """
    levels = []
    while not levels or not levels[-1].where(F.col("size") > WIDTH).isEmpty():
        runs = (nodes.groupBy("tree", F.floor(F.col("position") / WIDTH).alias("position"), "size")
                .agg(F.array_sort(F.collect_list(F.struct("position", "digest"))).alias("run")).withColumn("children", F.col("run.digest")).drop("run"))
        digest = F.when(F.col("size") > 1, F.sha2(F.array_join("children", ""), 256)).otherwise(F.col("children")[0])
        levels.append(saved(runs.withColumn("digest", digest), folder, f"level-{len(levels)}"))
        nodes = levels[-1].select("tree", "position", F.ceil(F.col("size") / WIDTH).alias("size"), "digest")
    return levels


def _ways_up(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``tree, position, way`` for every node of the lowest of ``levels``.

    ``tops`` has a ``tree`` and the ``way`` up from its top.  A way lists the parents
    that a node meets, each as its ``children`` and the node's ``slot`` among them.
    """
    ways = tops.select("tree", F.lit(0).cast("long").alias("position"), "way")
    for level in reversed(levels):
        step = F.when(F.col("size") > 1, F.array(F.struct("children", "slot"))).otherwise(F.array())
        ways = (level.join(ways, ["tree", "position"]).select("*", F.posexplode("children").alias("slot", "child"))
                .select("tree", (F.col("position") * WIDTH + F.col("slot")).alias("position"), F.concat(step, "way").alias("way")))
    return ways


class _Parent:
    """A node's hash state before each child, and what follows each child."""

    def __init__(self, children: list[bytes]):
        state = hashlib.sha256()
        self.states, self.left, self.right = [], [], []
        for slot, child in enumerate(children):
            self.states.append(state.copy())
            self.left.append(b"".join(children[:slot]))
            self.right.append(b"".join(children[slot + 1 :]))
            state.update(child)
        self.digest = state.hexdigest().encode()

    def folded(self, slot: int, child: bytes) -> bytes:
        state = self.states[slot].copy()
        state.update(child)
        state.update(self.right[slot])
        return state.hexdigest().encode()


def _fold(documents: pa.Table, ways: pa.Table) -> pa.Table:
    """Fold the documents of one run of 256 to the root; ``ways`` has the one row of that run."""
    top = ways.to_pylist()[0]
    rows = sorted(documents.to_pylist(), key=lambda row: row["position"])
    above = [(_Parent([c.encode() for c in step["children"]]), step["slot"]) for step in top["way"]]
    rest = b"".join(parent.left[slot] + parent.right[slot] for parent, slot in above)
    nodes, size, levels = [row["leaf"].encode() for row in rows], rows[0]["size"], []
    for _ in range(2):
        if size > 1:
            levels.append([_Parent(nodes[i : i + WIDTH]) for i in range(0, len(nodes), WIDTH)])
            nodes, size = [parent.digest for parent in levels[-1]], -(-size // WIDTH)
    found = []
    for place, row in enumerate(rows):
        node, proof = (row["received"] or row["leaf"]).encode(), hashlib.sha256()
        for level in levels:
            place, slot = divmod(place, WIDTH)
            node = level[place].folded(slot, node)
            proof.update(level[place].left[slot])
            proof.update(level[place].right[slot])
        proof.update(rest)
        for parent, slot in above:
            node = parent.folded(slot, node)
        found.append((row["doc_id"], row["leaf"], top["subroot"], top["root"], proof.hexdigest(), node.decode(), node.decode() == top["root"]))
    names = [field.split()[0] for field in PROOF.split(", ")]
    return pa.table(dict(zip(names, zip(*found, strict=True), strict=True)), pa.schema([(n, pa.int64() if n == "doc_id" else pa.bool_() if n == "verified" else pa.string()) for n in names]))


def manifest_proofs(documents: DataFrame, received: Column | None = None) -> DataFrame:
    """One row per document: its leaf, its source's top, the root, a proof and the check of the received text.

    ``documents`` has the columns ``doc_id, source, lang, n_chars, text``; others are left
    aside.  Leaves of a source are ordered by ``doc_id``, nulls first, and rows with equal ids by
    their digests; sources are ordered by name, null first.  ``proof_sha256`` hashes the
    document's siblings on the way to the root.  ``received`` is the text as it arrived
    (by default that of the documents): the root folded from it is ``folded_root``, and
    ``verified`` tells whether both roots agree.  An empty table has no root and no rows.
    """
    folder = work_dir(documents.sparkSession, "manifest")
    text = F.col("text") if received is None else received
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), leaf_digest([F.col(c) for c in FIELDS]).alias("leaf"),
                            F.when(~text.eqNullSafe(F.col("text")), leaf_digest([*map(F.col, FIELDS[:-1]), text])).alias("received"))
    rows = saved(rows, folder, "digests")  # sorting reads them twice
    leaves = saved(numbered(rows, "source", [F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("received")], f"{folder}/documents")
                   .select("doc_id", "leaf", "received", "position", F.col("group_start").alias("tree"), F.col("group_size").alias("size")), folder, "leaves")
    levels = _climb(leaves.select("tree", "position", "size", F.col("leaf").alias("digest")), f"{folder}/sources")

    tops = levels[-1].select("tree", "digest").withColumn("all", F.lit(0))
    placed = saved(numbered(tops, "all", [F.col("tree")], f"{folder}/tops")
                   .select("tree", "digest", "position", F.lit(0).cast("long").alias("of"), F.col("group_size").alias("size")), folder, "subroots")
    upper = _climb(placed.select(F.col("of").alias("tree"), "position", "size", "digest"), f"{folder}/root")
    root = upper[-1].select("tree", F.col("digest").alias("root"))
    start = root.select("tree", F.array().cast("array<struct<children:array<string>,slot:int>>").alias("way"))
    ways = _ways_up(upper, start).join(placed.select("position", F.col("tree").alias("source_tree"), F.col("digest").alias("subroot")), "position")
    ways = saved(ways.join(root, "tree").select(F.col("source_tree").alias("tree"), "way", "subroot", "root"), folder, "ways")
    runs = _ways_up(levels[2:], ways).join(ways.drop("way"), "tree")

    run = [F.col("tree"), F.floor(F.col("position") / WIDTH**2).alias("run")]
    return leaves.groupBy(*run).cogroup(runs.groupBy("tree", F.col("position").alias("run"))).applyInArrow(_fold, PROOF)
