"""Conversation trie and dataset manifest against plain Python versions."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staffscope.llm import conversation_trie, merkle


def trie_rows(talks):
    """Nodes of a trie built by listing the members of every prefix."""
    members = defaultdict(set)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(talks[c]) == len(node)))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
                  sum(not any(m[: len(n)] == n and m != n for m in below) for n in below),
                  sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


# Made-up chat turns.
TALKS = {
    1: [("user", "hi"), ("assistant", "hello")],
    2: [("user", "hi"), ("assistant", "hello")],
    3: [("user", "hi")],
    4: [("user", "hi"), ("assistant", "hello"), ("user", "ünï code")],
    5: [("user", "")],
    6: [("userx", "")],
    7: [("user", "hi"), ("assistant", "other")],
    40: [("user", str(i % 3)) for i in range(2500)],
    -9: [("user", str(i % 3)) for i in range(1100)] + [("user", "end")],
    12345: [("user", "hi")],
}


def test_trie_equals_brute_force(spark):
    turns = [(c, i, r, t, "x", 0) for c, talk in TALKS.items() for i, (r, t) in enumerate(talk)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, said string, position int").repartition(7)
    short = {c: t for c, t in TALKS.items() if len(t) < 100}
    got = conversation_trie.prefix_trie(frame.where(frame.conv_id.isin(*short)), spark.createDataFrame([(8,), (1,)], "conv_id long"))
    assert {tuple(r) for r in got.collect()} == trie_rows(short | {8: []})
    got = conversation_trie.prefix_trie(frame.where("conv_id in (40, -9)")).collect()
    assert len(got) == 1 + 2500 + 1 and sum(r.n_convs == 2 for r in got) == 1 + 1100
    root = next(r for r in got if r.depth == 0)
    assert (root.conv_id, root.n_leaves, root.saved_tokens, root.n_children) == (-9, 2, 1100, 1)


def test_trie_of_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (1, 2, "user", "a"), (1, 2, "user", "a"), (None, 1, "user", "lost"), (2, 0, "", "a"), (2, 1, "user", "a"), (2, 2, "user", None)]
    got = {tuple(r) for r in conversation_trie.prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    assert got == trie_rows({1: [("", "a"), ("user", "a"), ("user", "a"), ("user", "b")], 2: [("", "a"), ("user", "a"), ("user", "")]})
    assert conversation_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def root_of(trees):
    """The root, each tree's top and the siblings of each leaf, level by level."""

    def climb(nodes):
        around = [[] for _ in nodes]
        places = list(range(len(nodes)))
        while len(nodes) > 1:
            for i, place in enumerate(places):
                run = nodes[place // 16 * 16 : place // 16 * 16 + 16]
                around[i] += [n for j, n in enumerate(run) if j != place % 16]
            places = [p // 16 for p in places]
            nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        return nodes[0], around

    tops = [climb(tree) for tree in trees]
    root, above = climb([top for top, _ in tops])
    return root, [(top, [siblings + above[i] for siblings in around]) for i, (top, around) in enumerate(tops)]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16}, {None: 1, "a": 17, "b": 256, "é": 257, "Z": 15}, {f"s{i}": 1 + i % 3 for i in range(20)} | {"big": 4200}])
def test_manifest_equals_brute_force(spark, sizes):
    rows = [(n * 10_000 + i, source, None if i % 7 == 0 else "en", i, None if i % 11 == 0 else f"Text é {i}") for n, (source, size) in enumerate(sizes.items()) for i in range(size)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, leaf string").repartition(5)
    changed = {r[0] for r in rows if r[0] % 3 == 0 and r[4]}
    got = {r.doc_id: r for r in merkle.manifest_proofs(frame, F.expr("if(doc_id % 3 = 0, lower(text), text)")).collect()}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = [[r for r in rows if r[1] == s] for s in order]
    root, tops = root_of([[leaf(r, r[4]) for r in tree] for tree in trees])
    assert len(got) == len(rows)
    for tree, (top, around) in zip(trees, tops, strict=True):
        for row, siblings in zip(tree, around, strict=True):
            found = got[row[0]]
            assert (found.leaf, found.subroot, found.root, found.proof_sha256) == (leaf(row, row[4]), top, root, digest(*siblings))
            assert found.verified == (found.folded_root == root) == (row[0] not in changed)
    # The folded root is that of the whole tree with only this document changed.
    for place, tree in enumerate(trees):
        for row in [r for r in tree if r[0] in changed][:2] + [r for r in tree if r[0] in changed][-1:]:
            altered = [[leaf(r, r[4].lower() if r == row else r[4]) for r in t] if i == place else [leaf(r, r[4]) for r in t] for i, t in enumerate(trees)]
            assert got[row[0]].folded_root == root_of(altered)[0]


def test_manifest_of_odd_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    assert merkle.manifest_proofs(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "s", "en", 3, "one"), (1, "s", "en", 3, "one"), (1, "s", "en", 3, "two"), (None, None, None, None, None), (2, "s", "", 0, ""), (3, "s", "en", 2_000_000, "long" * 500_000)]
    got = merkle.manifest_proofs(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 6 and all(r.verified for r in got) and len({r.root for r in got}) == 1 and len({r.leaf for r in got}) == 5
