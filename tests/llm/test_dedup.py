"""Near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import re

import pytest

from staffscope.llm.components import connected_components
from staffscope.llm.near_dedup import near_duplicates
from staffscope.llm.substring_dedup import remove_repeats
from staffscope.session import work_dir
from tests.llm.corpus import SCHEMA, mixed_corpus, rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None) -> set[tuple]:
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components_by_hand(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def removed_by_hand(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    result = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for j in range(13)}
        result[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return result


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return mixed_corpus()


def test_near_duplicates_match_brute_force(spark, texts):
    found = near_duplicates(spark.createDataFrame(rows(texts), SCHEMA).repartition(5)).collect()
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t in texts.items()}
    assert {r.doc_id: r.component_id for r in found} == components_by_hand(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert len(found) == len(texts)


def test_chain_of_edits_is_one_group(spark):
    """Neighbours in the chain are similar; its ends are not, so only links through others join them."""
    base = [f"w{i}" for i in range(300)]
    texts = {i: " ".join([f"new{j}" for j in range(i * 10)] + base[i * 10 :]) for i in range(20)}
    assert components_by_hand(texts)[19] == 0
    found = near_duplicates(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    assert {r.component_id for r in found} == {0}


def test_repeated_passages_match_brute_force(spark, texts):
    found = remove_repeats(spark.createDataFrame(rows(texts), SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == removed_by_hand(texts)


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeats])
def test_empty_tables_and_repeated_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
    text = " ".join(f"w{i}" for i in range(30))
    found = operator(spark.createDataFrame(rows([(5, text), (5, text), (5, None), (None, text)]), SCHEMA)).collect()
    assert [r.doc_id for r in found] == [5, 5, 5]
    assert all(not r.asDict().get("n_removed") and r.asDict().get("kept") in (True, text, "") for r in found)


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(3, i) for i in range(4, 30)] + [(50, 50)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), work_dir(spark, "components"))
    assert {r.id: r.component for r in found.collect()} == \
        {i: 100 for i in range(100, 141)} | {i: 3 for i in range(3, 30)} | {50: 50}
