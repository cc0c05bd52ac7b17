"""The language model: counts against a plain version, probabilities that add up, held-out texts."""

import collections
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from delaycast.llm import language_model as lm


def plain_tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    return [w for w in lowered.split(" ") if w] + [None]


@pytest.fixture(scope="module")
def texts():
    # made-up texts in two "languages" with rare words, and odd ones
    rng = random.Random(4)
    words = [[f"{a}{b}" for a in "abcdefgh" for b in ("on", "er", "th")], [f"{a}{b}é" for a in "abcdefgh" for b in "xyz"]]
    common = [["the", "of"], ["le", "de"]]
    odd = [None, "", " \n ", "ÉA\x0bb\x1cC d", "THE the. x" * 3, "w " * 9000, "z" * 70 + " " + "z" * 70]
    return odd + [" ".join(rng.choice(common[i % 2] if rng.random() < 0.4 else words[i % 2] + [f"R{rng.randrange(10**6)}"]) for _ in range(120)) for i in range(300)]


def test_scores(spark, corpus, texts):
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(None, "the of", None), (1, "", None)]
    docs = corpus(rows).repartition(3)
    got = lm.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2).collect()
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = collections.Counter(w for i, t, _ in rows if not out(i) for w in plain_tokens(t))
    n = sum(counts.values())
    want = []
    for i, t, _ in rows:
        found = plain_tokens(t)
        base = sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in found)
        want.append((i if i is not None else -1, out(i), len(found), sum(counts[w] > 0 for w in found), n, round(base, 6)))
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(want)
    unseen = [r for r in got if r.held_out and r.n_tokens > 100]
    assert len(unseen) > 20 and sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert all(r.score < 0 for r in got)


def test_nothing_to_learn_from(spark, corpus):
    docs = corpus([(1, "a b", None), (2, None, None)])
    rows = lm.score_texts(docs, F.lit(True)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
    assert all(np.isfinite(r.score) for r in rows)
    assert lm.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_probabilities_add_up_to_one(spark, corpus, texts):
    docs = corpus([(i, t or "", None) for i, t in enumerate(texts)])
    counts = lm.stored(lm.count_words(docs.select("text")))
    model = lm.fit(docs.select("text"), counts)
    known = counts.toPandas()
    words = pa.array(known["word"], pa.string())
    classes = model.classes(words)
    code, found, starts = lm.tokens(pa.array(["the aon le", "R1 bxé"]))
    p = lm.softmax(model.weights, lm.word_features(code, found, starts))
    assert np.allclose(p.sum(1), 1, atol=1e-5)
    within = np.bincount(classes, 10 ** model.seen(known["n"].to_numpy(), classes), lm.CLASSES)
    unseen = 10 ** model.seen(np.zeros(lm.CLASSES), np.arange(lm.CLASSES))
    assert np.allclose(within + unseen, 1)
    assert pc.index(words, "").as_py() >= 0
