"""Windows of a fixed length that occur more than once in a corpus, found exactly.

Documents are cut into runs of neighbouring windows that share their least gram
(see ``fingerprints``).  Only runs whose gram occurs elsewhere can hold a
repeated window; a run whose whole content occurs elsewhere is repeated from end
to end.  What is undecided after that, near the ends of common passages, is
compared window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.llm.common import document_key, stored, whole_text
from delaycast.llm.fingerprints import Sequence, window_runs

Codes = Callable[[bytes], np.ndarray]
Cut = Callable[[str, list], tuple]
ROWS = "key long, first int, last int, place int, gram long, content long"


def runs_of(docs: DataFrame, codes: Codes, window: int, gram: int) -> DataFrame:
    """All runs of ``docs`` (key, text): key, first and last start, the gram's place, gram and content fingerprints."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            parts, lengths = [], []
            for text in b["text"]:
                parts.append(window_runs(Sequence(codes(text.encode())), window, gram))
                lengths.append(len(parts[-1][0]))
            if parts:
                columns = zip(("first", "last", "place", "gram", "content"), map(np.concatenate, zip(*parts, strict=True)), strict=True)
                yield pd.DataFrame({"key": np.repeat(b["key"].to_numpy(), lengths), **dict(columns)})

    return docs.mapInPandas(run, ROWS)


def blocks_of(docs: DataFrame, codes: Codes, window: int, block: int) -> DataFrame:
    """The spans of window starts of ``docs`` (key, text, spans) in blocks of up to ``block`` starts.

    ``gram`` is what all windows of a full block share, ``content`` what those of
    the block cover together.  Blocks are laid out from the place of the span's
    least gram, so copies of a passage are cut alike, whatever surrounds them.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for key, text, spans in zip(b["key"], b["text"], b["spans"], strict=True):
                s = Sequence(codes(text.encode()))
                marks = [np.arange(x["first"] - (x["first"] - x["place"]) % block, x["last"] + 1, block) for x in spans]
                counts = [len(m) for m in marks]
                low = np.concatenate(marks)
                bounds = [np.repeat([x[c] for x in spans], counts) for c in ("first", "last", "place")]
                first, last = np.maximum(low, bounds[0]), np.minimum(low + block - 1, bounds[1])
                shared, content = s.spans(low + block - 1, low + window), s.spans(first, last + window)
                out.append((np.full(len(low), key), first, last, bounds[2], shared.view(np.int64), content.view(np.int64)))
            if out:
                yield pd.DataFrame(dict(zip(("key", "first", "last", "place", "gram", "content"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    return docs.mapInPandas(run, ROWS)


def settled(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits spans of window starts into those repeated as a whole and those still open.

    A span whose shared part occurs once holds no repeated window.  One span
    speaks for all with its content, and only if the shared part also occurs
    with another content.
    """
    one = F.min(F.struct("key", "first", "last", "place")).alias("one")
    contents = stored(rows.groupBy("gram", "content").agg(F.count("*").alias("n"), one))
    whole = rows.join(contents.where("n > 1").select("gram", "content"), ["gram", "content"], "left_semi").select("key", "first", "last")
    several = contents.groupBy("gram").agg(F.count("*").alias("contents")).where("contents > 1")
    return whole, contents.join(several, "gram", "left_semi").select("one.*")


def repeated_starts(docs: DataFrame, runs: DataFrame, codes: Codes, window: int, blocks: tuple[int, ...]) -> DataFrame:
    """Key and spans of starts of all repeated windows.

    ``runs``: those whose gram may occur elsewhere; ``docs``: the distinct texts
    they lie in; ``blocks``: the lengths, down to 1, at which open spans are compared.
    """
    whole, open_spans = settled(runs)
    for block in blocks:
        spans = open_spans.groupBy("key").agg(F.collect_list(F.struct("first", "last", "place")).alias("spans"))
        rows = stored(blocks_of(docs.join(spans, "key"), codes, window, block))
        more, open_spans = settled(rows)
        whole = whole.unionByName(more)
    return whole.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def without_repeats(
    docs: DataFrame, codes: Codes, window: int, gram: int, blocks: tuple[int, ...], candidates: Callable[[DataFrame], DataFrame], cut: Cut, schema: str, untouched: list[Column]
) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) after its repeated windows are cut out.

    ``candidates`` keeps the runs whose gram may occur elsewhere.  ``cut`` gets a
    text and its spans and gives the columns of ``schema``; ``untouched`` gives
    the same columns for a text that has none.  Only texts with candidates are
    shuffled to be compared.
    """
    names = [x.split()[0] for x in schema.split(", ")]
    keyed = docs.select("doc_id", document_key().alias("key"), whole_text().alias("text"))
    runs = stored(candidates(stored(runs_of(keyed.select("key", "text"), codes, window, gram))))
    texts = stored(keyed.select("key", "text").join(runs.select("key").distinct(), "key").dropDuplicates(["key"]))
    starts = repeated_starts(texts, runs, codes, window, blocks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(key, *cut(text, spans)) for key, text, spans in zip(b["key"], b["text"], b["spans"], strict=True)]
            yield pd.DataFrame(rows, columns=["key", *names])

    changed = texts.join(starts, "key").mapInPandas(run, f"key long, {schema}")
    plain = keyed.select("doc_id", "key", *[c.alias(f"plain_{n}") for c, n in zip(untouched, names, strict=True)])
    return plain.join(changed, "key", "left").select("doc_id", *[F.coalesce(n, f"plain_{n}").alias(n) for n in names])


def covered(spans: list, size: int, window: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window that starts in the spans."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, [x["first"] for x in spans], 1)
    np.add.at(edges, [x["last"] + window for x in spans], -1)
    return np.cumsum(edges[:-1]) > 0
