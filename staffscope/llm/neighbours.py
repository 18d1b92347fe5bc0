"""Approximate nearest neighbours in a hierarchical k-means tree.

A query visits leaves best bin first, through a priority queue of centres.  How many
leaves it visits is calibrated: it grows until a set of trial queries finds enough
of its true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.llm.tables import saved
from staffscope.session import work_dir

# The tree is fitted on about this many vectors, chosen by hash; every vector is indexed.
TREE_SAMPLE = 20_000
BRANCHES = 8
# A leaf holds at most this share of the vectors, so that queries visit equally many leaves at any size.
LEAF_SHARE = 1 / 64
LEAF_SAMPLE = 24
TRIALS = 200
RECALL = 0.97
# Rows of one leaf that are compared with its queries at a time.
BLOCK_ROWS = 20_000
# Pairs of a query and a row that are compared in one step.
PAIRS = 200_000


def fit_tree(vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, list[list[int]]]:
    """Centres and children of all nodes; node 0 is the root, and a leaf has no children."""
    rng = np.random.default_rng(seed)
    centres, children, todo = [vectors.mean(axis=0)], [[]], [(0, vectors)]
    while todo:
        node, own = todo.pop()
        if len(own) <= max(LEAF_SAMPLE, LEAF_SHARE * len(vectors)) or (own == own[0]).all():
            continue
        middle = own[rng.choice(len(own), min(BRANCHES, len(own)), replace=False)]
        for _ in range(8):
            near = _squares(own, middle).argmin(axis=1)
            middle = np.array([own[near == k].mean(axis=0) if (near == k).any() else middle[k] for k in range(len(middle))])
        near = _squares(own, middle).argmin(axis=1)
        groups = [k for k in range(len(middle)) if (near == k).any()]
        if len(groups) < 2:
            continue
        for k in groups:
            children[node].append(len(centres))
            todo.append((len(centres), own[near == k]))
            centres.append(middle[k])
            children.append([])
    return np.array(centres), children


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (b * b).sum(axis=1) - 2 * a @ b.T


def leaf_order(query: np.ndarray, tree: tuple) -> Iterator[int]:
    """Leaves in the order in which the query visits them."""
    centres, children = tree
    distance = ((centres - query) ** 2).sum(axis=1)
    queue = [(0.0, 0)]
    while queue:
        node = heapq.heappop(queue)[1]
        if children[node]:
            for child in children[node]:
                heapq.heappush(queue, (distance[child], child))
        else:
            yield node


def leaf_of(vectors: np.ndarray, tree: tuple) -> np.ndarray:
    """The leaf of each vector: the nearest child at each level."""
    centres, children = tree
    nodes = np.zeros(len(vectors), int)
    while (inner := [n for n in np.unique(nodes).tolist() if children[n]]):
        for node in inner:
            own = np.flatnonzero(nodes == node)
            nodes[own] = np.array(children[node])[_squares(vectors[own], centres[children[node]]).argmin(axis=1)]
    return nodes


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k nearest of the rows by exact cosine, ties to the smaller id."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": np.zeros(0, int), "vec_id": np.zeros(0, int), "score": np.zeros(0)})
    a, b = _matrix(queries["embedding"]), _matrix(rows["embedding"])
    query_ids, ids, lengths, norms = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy(), np.sqrt((a * a).sum(axis=1)), np.sqrt((b * b).sum(axis=1))
    unit, step, found = _unit(b).T, max(1, PAIRS // len(b)), []
    for first in range(0, len(a), step):
        own = slice(first, first + step)
        rough = _unit(a[own]) @ unit
        rough[query_ids[own, None] == ids] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k, None] if len(b) > k else -2.0
        q, r = np.nonzero(rough >= np.maximum(least - 1e-9, -2.0))
        q += first
        # The same sums in the same order for every row, so equal vectors have equal scores.
        score = (b[r] * a[q]).sum(axis=1) / (norms[r] * lengths[q])
        order = np.lexsort((ids[r], -score, q))
        q, r, score = q[order], r[order], score[order]
        near = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append(pd.DataFrame({"query_id": query_ids[q[near]], "vec_id": ids[r[near]], "score": score[near]}))
    return pd.concat(found)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by cosine.

    Both tables have ``vec_id, embedding``.  Returns ``query_id, rank, vec_id, score``.
    Rows with the query's own id are no candidates.  Null and zero vectors and those
    with a null or non-finite component take no part, nor do rows without an id or
    with another length than most vectors.  Repeated rows count once.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "neighbours")
    rows = saved(_valid(vectors), folder, "vectors")
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == lengths["n"])
    queries = saved(_valid(queries).where(F.size("embedding") == lengths["n"]), folder, "queries")
    total = rows.count()
    sample = _by_hash(rows, total, TREE_SAMPLE)
    tree = fit_tree(_unit(_matrix(sample["embedding"])))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=leaf_of(_unit(_matrix(batch["embedding"])), tree))

    placed = saved(rows.mapInPandas(place, "vec_id long, embedding array<double>, leaf int"), folder, "leaves")
    leaves = saved(placed.groupBy("leaf").agg(F.count("*").alias("n")), folder, "sizes")
    sizes = {r.leaf: r.n for r in leaves.collect()}  # bounded by the tree
    visits = _calibrated_visits(placed, _by_hash(queries, queries.count(), TRIALS), tree, k, recall)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"], batch["embedding"], strict=True):
                leaves, seen = [], 0
                for leaf in leaf_order(_unit(np.array([vector], float))[0], tree):
                    if len(leaves) >= visits and seen > k:
                        break
                    leaves.append(leaf)
                    seen += sizes.get(leaf, 0)
                blocks = [(leaf, block) for leaf in leaves for block in range(-(-sizes.get(leaf, 0) // BLOCK_ROWS))]
                yield pd.DataFrame(blocks, columns=["leaf", "block"]).assign(vec_id=vec_id, embedding=[vector] * len(blocks))

    asked = queries.mapInPandas(visit, "leaf int, block int, vec_id long, embedding array<double>")
    split = placed.join(leaves, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / BLOCK_ROWS)).cast("int")).drop("n")
    found = asked.groupBy("leaf", "block").cogroup(split.groupBy("leaf", "block")).applyInPandas(
        lambda q, r: _best(q, r, k), "query_id long, vec_id long, score double")
    return _ranked(found, k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """Merge each query's lists, of which there is one for each block it visited."""
    entry = F.struct((-F.col("score")).alias("far"), "vec_id", "score")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(entry)), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "b")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "b.vec_id", "b.score")


def _valid(vectors: DataFrame) -> DataFrame:
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & values.isNotNull())
            .where(finite & F.exists(values, lambda x: x != 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")).distinct())


def _by_hash(rows: DataFrame, total: int, wanted: int) -> pd.DataFrame:
    """About ``wanted`` rows, the same ones in every run."""
    share = max(1, total // wanted)
    return rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0).toPandas().sort_values("vec_id")


def _calibrated_visits(placed: DataFrame, trials: pd.DataFrame, tree: tuple, k: int, recall: float) -> int:
    """Leaves to visit so that the trial queries find the share ``recall`` of their true neighbours."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _best(trials, batch, k)
            yield found.merge(batch[["vec_id", "leaf"]], on="vec_id")

    if trials.empty:
        return 1
    best = placed.mapInPandas(compare, "query_id long, vec_id long, score double, leaf int").toPandas()
    best = best.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)
    order = {q: {leaf: n for n, leaf in enumerate(leaf_order(_unit(np.array([v], float))[0], tree), 1)}
             for q, v in zip(trials["vec_id"], trials["embedding"], strict=True)}
    needed = sorted(order[q][leaf] for q, leaf in zip(best["query_id"], best["leaf"], strict=True))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1
