"""The other corpus operators against brute force, the tokenizer library, round trips and held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from staffscope.llm import bpe, decontamination, elias_fano, jobs, neighbours, ngram_trie, preferences, quality, token_files, warc
from staffscope.llm.tables import held_out
from staffscope.session import work_dir
from tests.llm.corpus import SCHEMA, mixed_corpus, prose, rows
from tests.llm.test_dedup import WORD, LOWER, shingles

ODD_TEXTS = ["", "  ", None, "áb Ñandú ñ ﬁ ½ x²", "it's don't WE'LL", "ΑΣ ΣΑΣ.", "<|endoftext|>a <|startoftext|> b<|endoftext|>", "日本語 テキスト",
             "a\x1cb c d", "x" * 3000, "🎉👩‍👩‍👧 ok", "a\tb\rc  d \n\n e", "́ a ́b", "İstanbul ǅ", " lead", "trail \n"]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return mixed_corpus(3) | {2000 + i: t for i, t in enumerate(ODD_TEXTS)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(rows(texts), SCHEMA).repartition(4).cache()


def test_benchmark_items_match_brute_force(spark, texts):
    items = {i: " ".join(prose(500 + i, n)) for i, n in enumerate([4, 5, 12, 30, 70, 300, 1, 2, 3])} | {10: None, 11: "", 12: " \n"}
    random.seed(1)
    found_in = dict(texts)
    for i, item in items.items():
        words = (item or "").split()
        for share in (0.5, 0.74, 0.8, 1.0):
            part = words[: round(len(words) * share)]
            found_in[3000 + i * 10 + int(share * 8)] = " ".join([*prose(i, 300), *part, *prose(i + 1, 3000)]).upper()
    expected = set()
    for d, text in found_in.items():
        words = WORD.findall((text or "").translate(LOWER))
        windows = {n: {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} for n in range(1, 6)}
        for i, item in items.items():
            own = shingles(item)  # all words as one where there are fewer than five
            shared = len(own & windows[min(5, len(item.split()))]) if own else 0
            if own and 100 * shared >= 75 * len(own):
                expected.add((d, i, len(own), shared))
    table = spark.createDataFrame([*items.items(), (5, items[5])], "item_id long, text string")
    found = decontamination.contaminated_documents(spark.createDataFrame(rows(found_in), SCHEMA), table)
    assert {tuple(r) for r in found.collect()} == expected
    assert len(expected) > 8
    assert "Python" not in found._jdf.queryExecution().toString()


def test_word_bpe_equals_the_library(documents, texts):
    path = jobs.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in bpe.encode_and_decode(documents, path).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids and found[i].n_tokens == len(ids)
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, documents, texts):
    path, folder = jobs.tokenizer_file("byte_bpe_50k.json"), work_dir(spark, "token-files")
    library = Tokenizer.from_file(path)
    index = token_files.write_token_files(documents, path, folder, end_id=2)
    found = {r.doc_id: r for r in token_files.read_token_files(index, folder).collect()}
    start = 0
    for i in sorted(texts):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        start += len(ids)
    one = token_files.read_token_files(index.where("doc_id = 1004"), folder).collect()
    assert [(r.doc_id, r.start) for r in one] == [(1004, found[1004].start)]


def test_elias_fano_finds_every_value():
    rng = np.random.default_rng(5)
    for values in ([], [0], [7], np.arange(200), np.unique(rng.integers(0, 2**63, 3000)), np.unique(rng.integers(0, 5000, 3000)), [0, 2**64 - 1], np.repeat([3, 9, 500], 100)):
        values = np.array(values, np.uint64)
        coded = elias_fano.EliasFano(elias_fano.encode(values))
        assert (coded.at(np.arange(len(values))) == values).all()
        assert (coded.all() == values).all()
        asked = np.unique(np.concatenate((values, values + np.uint64(1), rng.integers(0, 2**64, 500, np.uint64))))
        at = coded.find(asked)
        assert ((at >= 0) == np.isin(asked, values)).all()
        assert (values[at[at >= 0]] == asked[at >= 0]).all()
        place = np.arange(len(values))
        assert (coded.find(values, place, place + 1) >= 0).all()
        assert (coded.find(np.unique(values), len(values), np.full(len(np.unique(values)), len(values))) == -1).all()


def test_language_model_counts_and_held_out_score(documents, texts):
    found = {r.doc_id: r for r in ngram_trie.train_and_score(documents, held_out("doc_id", 7, 2)).collect()}
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in texts.items()}
    out = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts: dict = {}
    for i in texts.keys() - out:
        for t in tokens[i]:
            counts[t] = counts.get(t, 0) + 1
    total = sum(counts.values())
    for i, own in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in own))
    assert sum(found[i].score for i in out) > sum(found[i].base_score for i in out)


def test_language_model_prefers_words_it_has_seen(spark):
    model = ngram_trie.train(spark.createDataFrame(rows({1: "a b a c a b", 2: "b a a", 3: "c c d"}), SCHEMA))
    scores = {r.doc_id: r.score for r in ngram_trie.score(spark.createDataFrame(rows(dict(enumerate("abcde"))), SCHEMA), model).collect()}
    assert all(s < 0 for s in scores.values()) and scores[0] > scores[4]


def test_language_model_sees_longer_phrases(spark):
    # Every pair of words in "a b d" is as common as those in "a b c", but only the latter phrase occurs.
    learned = ["a b c", "x b d", "c x a", "d a x"] * 3
    model = ngram_trie.train(spark.createDataFrame(rows(dict(enumerate(learned))), SCHEMA))
    scores = {r.doc_id: r.score for r in ngram_trie.score(spark.createDataFrame(rows({1: "a b c", 2: "a b d"}), SCHEMA), model).collect()}
    assert scores[1] > scores[2] + 0.3


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_equals_brute_force(spark, order):
    random.seed(order)
    learned = [random.choices("abcdefg", range(1, 8), k=random.randrange(40)) for _ in range(60)]
    asked = learned[:5] + [random.choices("abcdefgh", k=n) for n in (0, 1, 2, 30)]
    grams: list[dict] = [{} for _ in range(order + 1)]
    for text in learned:
        padded = [None, *text, None]
        for n in range(1, order + 1):
            for end in range(max(2, n), len(padded) + 1):
                gram = tuple(padded[end - n : end])
                grams[n][gram] = grams[n].get(gram, 0) + 1
    off = [0.0] * (order + 1)
    for n in range(1, order + 1):
        once, twice = (list(grams[n].values()).count(k) for k in (1, 2))
        off[n] = min(0.95, max(0.1, once / (once + 2 * twice))) if once else 0.5

    def probability(gram: tuple) -> float:
        n = len(gram)
        if not n:
            return 1 / (len(grams[1]) + 1)
        followers = [c for g, c in grams[n].items() if g[:-1] == gram[:-1]]
        if not followers:
            return probability(gram[1:])
        return (max(grams[n].get(gram, 0) - off[n], 0) + off[n] * len(followers) * probability(gram[1:])) / sum(followers)

    found = ngram_trie.score(spark.createDataFrame(rows({i: " ".join(t) for i, t in enumerate(asked)}), SCHEMA),
                             ngram_trie.train(spark.createDataFrame(rows({i: " ".join(t) for i, t in enumerate(learned)}), SCHEMA), order))
    for r in found.collect():
        padded = [None, *asked[r.doc_id], None]
        assert r.score == pytest.approx(sum(np.log10(probability(tuple(padded[max(0, end - order) : end]))) for end in range(2, len(padded) + 1)), rel=5e-4)


def test_preference_pairs_share_their_prompt(spark):
    # Invented turns for this test.
    ask, good, bad, more = (0, "user", "Hi"), (1, "assistant", "Hello"), (1, "assistant", "Go away"), (2, None, None)
    pairs = [(1, [ask, good, more], [ask, bad]), (2, [ask, good], [ask, good]), (3, None, [ask]), (4, [ask], [ask, good]), (5, [good], [ask])]
    schema = f"pair_id long, chosen {preferences.TURNS}, rejected {preferences.TURNS}"
    found = {r.pair_id: r for r in preferences.preference_examples(spark.createDataFrame(pairs, schema)).collect()}
    assert {i: r.n_common for i, r in found.items()} == {1: 1, 2: 2, 3: 0, 4: 1, 5: 0}
    assert found[1].prompt == "<|user|>\nHi<|end|>\n"
    assert found[1].chosen == "<|assistant|>\nHello<|end|>\n<|user|>\n<|end|>\n"
    assert [p.text for p in found[1].chosen_parts if p.trained] == ["Hello<|end|>\n"]
    assert [p.text for p in found[1].rejected_parts if p.trained] == ["Go away<|end|>\n"]
    assert (found[2].chosen, found[2].rejected, found[3].chosen, found[4].chosen) == ("", "", "", "")
    turns = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "x")], "conv_id long, turn int, role string, text string")
    assert [[t.text for t in r.turns] for r in preferences.conversations_of(turns).collect()] == [["a", "b"]]


def test_quality_of_held_out_labels(spark, sf01):
    found = jobs.document_quality(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out").collect()
    right = sum((r.score >= 0.7) == (r.quality == 1) for r in found)
    assert len(found) > 30 and right / len(found) > 0.95
    assert all(r.predicted == (r.score >= 0.7) and 0 <= r.score <= 1 for r in found)


def test_quality_learns_from_wording_alone():
    # Both kinds of made-up text have words of the same lengths and letters.
    rng = random.Random(4)
    kinds = [["".join(rng.sample("abcdefghijkl", 6)) for _ in range(40)] for _ in range(2)]
    labels = np.array([i % 2 for i in range(600)], float)
    texts = [" ".join(rng.choices(kinds[i % 2], k=rng.randrange(20, 200))).encode() for i in range(600)]
    features, starts = quality.passage_features(texts)
    model = quality.AttentionModel(features[: starts[400]], starts[:401], labels[:400])
    scores = model.score(features[starts[400] :], starts[400:-1] - starts[400])
    assert ((scores > 0.5) == labels[400:]).mean() > 0.95


def test_passage_features_do_not_depend_on_neighbours():
    texts = [b"", b"One two  three", b" ", "naïve Straße\n".encode(), b"ab", b"word " * 500, b"x" * 3000]
    together, starts = quality.passage_features(texts)
    for k, text in enumerate(texts):
        alone, _ = quality.passage_features([text])
        assert np.array_equal(alone, together[starts[k] : starts[k + 1]])


def test_quality_model_equals_plain_loops():
    rng = np.random.default_rng(3)
    n_features = quality.passage_features([b""])[0].shape[1]
    features, starts, labels = rng.normal(size=(9, n_features)), np.array([0, 2, 3, 9]), np.array([1.0, 0.0, 1.0])
    model = quality.AttentionModel(features, starts, labels)
    p = model.weights

    def plain() -> np.ndarray:
        scores = []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            codes, weights = [], []
            for row in features[a:b]:
                code = np.tanh(np.clip((row - model.mean) / model.scale, -8, 8) @ p["W"] + p["b"])
                codes.append(code)
                weights.append(np.exp((np.tanh(code @ p["V"]) / (1 + np.exp(-code @ p["U"]))) @ p["w"]))
            bag = sum(w * c for w, c in zip(weights, codes, strict=True)) / sum(weights)
            scores.append(1 / (1 + np.exp(-(bag @ p["c"] + p["d"][0]))))
        return np.array(scores)

    assert np.allclose(model.score(features, starts[:-1]), plain())
    for name, gradient in model._gradients(features, starts[:-1], labels).items():
        for at in rng.integers(0, p[name].size, 5).tolist():
            losses = []
            for step in (1e-5, -1e-5):
                p[name].flat[at] += step
                losses.append(-np.log(np.where(labels == 1, plain(), 1 - plain())).mean())
                p[name].flat[at] -= step
            assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(gradient.flat[at], abs=1e-6, rel=1e-3)


def test_quality_of_odd_texts_and_no_labels(spark, documents, texts):
    labels = spark.createDataFrame([(None, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    found = quality.score_quality(documents, labels).collect()
    assert len(found) == len(texts) and all(r.score == 1 for r in found)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(0, 1010, 3)], "doc_id long, quality int, toxic int")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(documents, labels).collect())


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.concatenate((rng.normal(size=(3000, 16)) + 3 * rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)], np.ones((300, 16)))).astype(np.float32)
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] + [1.0] * 15), (9004, [float("inf")] + [1.0] * 15), (9005, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(*o, 0) for o in odd], "vec_id long, embedding array<float>, label int")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0")).collect()
    wide = vectors.astype(float)
    unit = wide / np.linalg.norm(wide, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3300, 50):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        cosine = (unit @ unit[q]).round(12)
        cosine[q] = -2
        best = np.lexsort((np.arange(3300), -cosine))[:5].tolist()
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(cosine[r.vec_id]) for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits / (66 * 5) >= 0.9
    assert len(found) == 66 * 5
    few = neighbours.nearest(table.where("vec_id < 3"), table.where("vec_id = 0")).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]


def test_archives_round_trip(spark):
    long, short = "<p>é</p>" * 200, "<p>short</p>"
    pages = {1: long, 2: short, 3: long, 4: short, 5: None, 6: "", 7: long, 8: "a\r\n\r\nb\r\n" * 300}
    table = spark.createDataFrame([(i, None if i == 2 else f"http://x/a b?{i}\n", h, i) for i, h in pages.items()] + [(None, "u", long, 0)],
                                  "page_id long, url string, html string, digest int").repartition(3)
    folder = work_dir(spark, "archives")
    index = warc.write_archives(table, folder)
    found = {r.page_id: r for r in warc.read_archives(index, folder).collect()}
    assert found.keys() == pages.keys()
    for i, html in pages.items():
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 7) if i in (1, 3) else ("response", None))
        assert found[i].payload == (None if i in (1, 3) else payload)
    assert [r.page_id for r in warc.read_archives(index.where("page_id = 8"), folder).collect()] == [8]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages, folder = spark.createDataFrame([], "page_id long, url string, html string"), work_dir(spark, "empty")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = token_files.write_token_files(empty, path, f"{folder}/tokens", end_id=2)
    for result in (decontamination.contaminated_documents(empty, benchmark), bpe.encode_and_decode(empty, path.replace("byte_bpe_50k", "word_bpe_49k")),
                   token_files.read_token_files(index, f"{folder}/tokens"), ngram_trie.train_and_score(empty, held_out("doc_id", 7, 2)),
                   quality.score_quality(empty, spark.createDataFrame([], "doc_id long, quality int")), neighbours.nearest(vectors, vectors),
                   warc.read_archives(warc.write_archives(pages, f"{folder}/pages"), f"{folder}/pages")):
        assert result.collect() == []
