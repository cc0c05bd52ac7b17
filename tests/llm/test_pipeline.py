"""All stages of the corpus pipeline on made-up documents, with columns named like the stages' own."""

import random
import time

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from delaycast.llm.line_dedup import drop_lines


def prose(rng, lines=6):
    common, words = ["the", "and", "of", "to", "with", "that"], ["".join(rng.choice("abcdefghijklmnoprstu") for _ in range(rng.randint(3, 8))) for _ in range(150)]
    return "\n".join(" ".join(rng.choice(common if rng.random() < 0.4 else words) for _ in range(14)).capitalize() + "." for _ in range(lines))


def test_stages(spark, tokenizer_path):
    rng = random.Random(8)
    own = [prose(rng) for _ in range(24)]
    shared = "Please read the terms and conditions of this site before you go on with it."
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(own)]
    rows += [(100, own[0] + "\n" + shared, "s0"), (101, own[1].replace("the", "The", 1), "s1"), (102, "#### $$$$", "s1"), (103, None, None), (104, "", "s2")]
    rows += [(200, prose(rng) + "\n" + shared, "s2"), (5, own[5], "s2")]
    docs = spark.createDataFrame([(*r, r[0], "k", "q", "c", [1], "d") for r in rows],
                                 "doc_id long, text string, source string, size long, key string, quality string, copies string, removed array<int>, `a.b` string")
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.stored(stage(spark, docs, ""))
        got = docs.collect()
        if name != "token ids":
            assert docs.columns == before.columns
            assert all((r["size"], r.key, r.quality, r.copies, r.removed, r["a.b"]) == (r.doc_id, "k", "q", "c", [1], "d") for r in got)
        if name == "quality rules":
            assert {r.doc_id for r in got} == {*range(24), 100, 101, 200}
        if name == "line dedup":
            assert sum(shared in r.text for r in got) == 1 and all(r.text for r in got)
        if name == "similar documents":
            assert {r.text for r in got} >= set(own[6:24]) and len(got) == len({r.text for r in got})
    texts, library = {r.doc_id: r.text for r in before.collect()}, Tokenizer.from_file(tokenizer_path)
    assert len(got) == before.count()
    for r in got:
        assert r.token_ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids
    assert corpus_pipeline.mix(spark, before.limit(0), "").count() == 0


def test_lines_are_dropped_in_linear_time(spark):
    df = spark.createDataFrame([("a\nb\n\nc", [1]), ("a", [0]), ("a\nb", [])], "text string, removed array<int>")
    assert [r[0] for r in df.select(drop_lines(F.col("text"), F.col("removed"))).collect()] == ["a\n\nc", "", "a\nb"]
    many = spark.range(1).select(F.array_join(F.sequence(F.lit(1), F.lit(200_000)), "\n").alias("text"), F.sequence(F.lit(0), F.lit(199_999), F.lit(2)).alias("removed"))
    start = time.monotonic()
    assert many.select(F.length(drop_lines(F.col("text"), F.col("removed")))).first()[0] > 0
    assert time.monotonic() - start < 30
