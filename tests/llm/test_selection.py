"""Quality rules and model, source mix, similar texts and vectors."""

import random

import numpy as np
from pyspark.sql import functions as F

from delaycast.llm.near_vectors import near_duplicates, recall_of, unit_vectors
from delaycast.llm.ngram_join import band_shape, join_similar
from delaycast.llm.quality_model import fit_rules, score
from delaycast.llm.quality_rules import quality_rules
from delaycast.llm.source_mix import mix_sources


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "and"]) if i % 3 == 0 else f"word{rng.randrange(9999)}" for i in range(n))


def test_rules(corpus):
    rng = random.Random(1)
    good = prose(rng, 80)
    rows = [(1, good, None), (2, "too short", None), (3, None, None), (4, "", None), (5, "a b c " * 40, None), (6, good.replace(" ", "$$ "), None)]
    got = {r.doc_id: r.quality for r in quality_rules(corpus(rows)).collect()}
    assert [i for i in got if got[i].kept] == [1]
    assert (got[5].n_words, got[5].n_repeat_words, got[5].base_failed) == (120, 120, True)
    assert (got[3].n_words, got[6].n_symbols, got[6].base_failed) == (0, 158, False)
    assert quality_rules(corpus([])).count() == 0


def test_model_tells_held_out_texts_apart(spark):
    rng = random.Random(2)
    rows = [(prose(rng, 60) if i % 2 else prose(rng, 60).upper().replace(" ", "!! "), i % 2) for i in range(400)]
    model = fit_rules(spark.createDataFrame(rows[:300], "text string, label int"))
    scored = score(spark.createDataFrame([*rows[300:], ("", None), (None, None)], "text string, label int"), *model).collect()
    assert all((r.score >= 0.7) == bool(r.label) for r in scored[:100])
    assert all(0 <= r.score <= 1 for r in scored)
    assert fit_rules(spark.createDataFrame([], "text string, label int"))[1] == []


def test_mix_meets_targets(corpus):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(1, 60), ["a", "b", "c", "d", None][min(i % 7, 4)]) for i in range(2000)] + [(None, None, "a"), (1, "w", "b"), (1, "w", "b")]
    docs = mix_sources(corpus(rows)).collect()
    assert len(docs) == len(rows)
    total, by = sum(d["size"] for d in docs), {}
    for d in docs:
        assert 0 <= d.copies <= 2
        s = by.setdefault(d.source, [d.target, d.source_size, 0, 0])
        s[2], s[3] = s[2] + d["size"], s[3] + d.copies * d["size"]
    assert abs(sum(s[0] for s in by.values()) - 1.5 * total) < 1e-6 * total
    for target, size, words, taken in by.values():
        assert size == words and target <= 2 * size and abs(taken - target) < 0.02 * target
    assert mix_sources(corpus([])).count() == 0


def test_similar_texts(corpus):
    rng = random.Random(4)
    base = [f"w{rng.randrange(10**6)}" for _ in range(100)]
    near = [*base[:50], "other", *base[51:]]
    far = [w if i % 8 else "new" for i, w in enumerate(base)]
    texts = [base, base, near, far]
    rows = [(i + 1, " ".join(t), None) for i, t in enumerate(texts)] + [(9, "a b", None), (10, "a b", None), (11, None, None), (12, "", None), (1, " ".join(base), None)]
    got = {(r.doc_id, r.class_id, r.n_links, r.kept) for r in join_similar(corpus(rows)).collect()}
    assert got == {(1, 1, 1, True), (2, 1, 1, False), (3, 1, 1, False), (4, 4, 0, True), (9, 9, 0, True), (10, 9, 0, False), (11, 11, 0, True), (12, 12, 0, True)}
    assert join_similar(corpus([])).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 16))
    v = np.concatenate([centres, *[c + 0.2 * rng.standard_normal((n, 16)) for c, n in zip(centres, (600, 20, 5, 1, 1))]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(1000 + i, x) for i, x in enumerate(odd)]
    got = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    u = v / np.linalg.norm(v, axis=1)[:, None]
    close = u @ u.T >= 0.9
    found, there = sum(got[i].n_links for i in range(len(v))), close.sum() - len(v)
    assert 0.97 * there <= found <= there
    assert all(got[i].n_links <= close[i].sum() - 1 for i in range(len(v)))
    assert all((got[1000 + i].n_links, got[1000 + i].component_id, got[1000 + i].kept) == (0, 1000 + i, True) for i in range(len(odd)))
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_groups_of_close_copies_are_linked_to_each_other(spark):
    rng = np.random.default_rng(6)
    a, b, far = np.linalg.qr(rng.standard_normal((32, 3)))[0].T
    centres = [a, 0.95 * a + (1 - 0.95**2) ** 0.5 * b, far]
    v = np.concatenate([c + 0.002 * rng.standard_normal((20, 32)) for c in centres])
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {i: (39, 0) if i < 40 else (19, 40) for i in range(60)}


def test_recall_counts_small_groups(spark):
    rng = np.random.default_rng(7)
    group, pairs = np.repeat(rng.standard_normal((1, 32)), 100, 0), np.repeat(rng.standard_normal((10, 32)), 2, 0)
    units = unit_vectors(spark.createDataFrame([(i, x.tolist()) for i, x in enumerate([*group, *pairs])], "vec_id long, embedding array<double>")).cache()
    links = units.withColumn("n_links", F.lit(99))
    first = np.array(group[0] / np.abs(group[0]).max())
    of_group = links.where(F.col("unit") == (first / np.linalg.norm(first)).tobytes()).select("id", "n_links")
    assert of_group.count() == 100
    assert recall_of(of_group, units, 0.9) == 0


def test_mix_of_few_documents_comes_near_its_targets(corpus):
    rng = random.Random(5)
    for n in (10, 12):  # sizes differ by up to 40 times
        docs = mix_sources(corpus([(i, "w " * rng.randrange(20, 800), f"s{i % 3}") for i in range(3 * n)]), keep_text=False).collect()
        for s in {d.source for d in docs}:
            own = [d for d in docs if d.source == s]
            assert abs(sum(d.copies * d["size"] for d in own) - own[0].target) < 0.08 * own[0].target


def test_bands_reach_the_recall_at_any_similarity():
    for similarity in (0.05, 0.2, 0.5, 0.8, 0.95):
        bands, rows = band_shape(similarity, 0.98)
        assert 1 - (1 - similarity**rows) ** bands >= 0.98 - 1e-9
