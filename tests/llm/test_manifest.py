"""The Merkle manifest against a plain version that hashes lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from delaycast.llm.manifest import audit


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, text):
    values = [doc_id, source, "en", 7, text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def gathered(digests):
    """The last node above a list of digests, and each digest's siblings on its way there."""
    proofs, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(a, min(a + 16, len(digests))) for a in range(0, len(digests), 16)]
        for run in runs:
            for i in run:
                for g in groups[i]:
                    proofs[g] += [digests[j] for j in run if j != i]
        digests, groups = [h(*[digests[i] for i in r]) for r in runs], [[g for i in r for g in groups[i]] for r in runs]
    return digests[0], proofs


def plain_manifest(rows):
    by_source = {}
    for r in rows:
        by_source.setdefault(r[1], []).append((r[0], leaf(*r)))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: gathered([d for _, d in sorted(by_source[s])]) for s in names}
    root, above = gathered([trees[s][0] for s in names])
    out = {}
    for s, more in zip(names, above):
        for (doc_id, digest), proof in zip(sorted(by_source[s]), trees[s][1]):
            out[doc_id] = (digest, trees[s][0], root, h(*proof, *more))
    return out


@pytest.mark.parametrize("sizes", [
    {"a": 300, "B": 17, None: 16, "": 1, "é": 2, "z": 33},
    {f"s{i}": 1 + i % 3 for i in range(40)},
    {"only": 5}, {"one": 1},
])
def test_equals_lists(spark, sizes):
    # made-up texts; every seventh is delivered in lower case
    rows = [(i, s, None if i % 11 == 3 else f"Text {i} É\n" if i % 2 else "low") for i, s in enumerate(x for s, n in sizes.items() for x in [s] * n)]
    docs = spark.createDataFrame([(*r, "en", 7, "x", 3) for r in rows], "doc_id long, source string, text string, lang string, n_chars int, digest string, at int")
    got = audit(docs.repartition(3), F.translate("text", "T", "t"), F.col("doc_id") % 7 == 0).collect()
    want = plain_manifest(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == want[r.doc_id]
        intact = r.doc_id % 7 or "T" not in (rows[r.doc_id][2] or "")
        assert r.verified == bool(intact) and (r.folded_root == r.root) == r.verified


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "a", "x", None, 1), (1, "a", "x", None, 1), (1, "a", "y", None, 1)],
                                 "doc_id long, source string, text string, lang string, n_chars int")
    rows = audit(docs, F.lit("other"), F.col("text") == "y").collect()
    assert sorted(r.verified for r in rows) == [False, True, True, True]
    assert audit(docs.limit(0), F.col("text"), F.lit(True)).count() == 0
