"""Remove lines that repeat an earlier line, longer ones also up to one changed word.

Equal lines are found by their hash, whatever their length.  For the others,
deletion neighbourhood: a line's variants are the line and what is left when one
word goes.  Two lines are within one edit exactly if they agree in the variant
without the same word of equally long lines, or if one line is a variant of the
other.  Variants are hashed with that position, which settles the distance, and
each hash keeps only its earliest lines, so frequent lines make no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.llm.common import document_key, stored, whole_text
from delaycast.llm.fingerprints import IS_SPACE, Sequence, mixed, text_runs, word_codes

#: Lines of fewer words are often one word apart by chance; they only go if they equal an earlier line.
LEAST_WORDS = 8
#: Hashes of a line's two halves, as it is and as if one word were left out.
HALVES = ["head", "tail", "head_less", "tail_less"]


def line_words(text: bytes) -> tuple[Sequence, np.ndarray, np.ndarray]:
    """The text's words, and where each line's words start and end."""
    raw = np.frombuffer(text, np.uint8)
    starts = np.cumsum(np.diff(IS_SPACE[raw].astype(np.int8), prepend=1) == -1)
    ends = np.append(np.flatnonzero(raw == 10), len(raw))
    counts = np.append(0, starts)[ends]
    return Sequence(word_codes(text)), np.append(0, counts[:-1]), counts


def line_variants(s: Sequence, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words a to b without each word in turn, first bare and then with the word's place."""
    i = np.arange(a, b)
    # the words behind the gap move up by one power
    rest = (s.sums[i] - s.sums[a]) + (s.sums[b] - s.sums[i + 1]) * s.down[1]
    bare = mixed(rest * s.down[a])
    return bare, mixed(bare + (i - a + 1).astype(np.uint64) * np.uint64(0x632BE59BD9B4E019) + np.uint64(b - a))


def variant_rows(lines: list[tuple]) -> pd.DataFrame:
    """A row per variant of each line: kind 0 for the line, 1 for bare and 2 for placed variants."""
    hashes, sizes, *names = zip(*lines, strict=True)
    kinds = np.concatenate([np.repeat([0, 1, 2], [1, n // 2, n // 2]) for n in sizes])
    named = {c: pd.Series(v).repeat(sizes).to_numpy() for c, v in zip(("line", "doc_id", "key", "no"), names, strict=True)}
    return pd.DataFrame({"variant": np.concatenate(hashes).view(np.int64), "kind": kinds, **named})


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every document with the numbers of its lines that repeat an earlier one.

    Lines are split at \\n and compared by their words; earlier means a smaller
    doc_id (null first) or a line further up.  A line with a word goes if an
    earlier line, removed or not, equals it, or if both have ``least_words`` and
    differ by one word changed, added or left out.
    Gives doc_id, key (see ``document_key``), n_lines and removed (line numbers
    from 0), one row per input row; equal rows get the same numbers.  A null
    text is one empty line.  Needs a checkpoint folder.
    """
    keyed = docs.select("doc_id", document_key().alias("key"), whole_text().alias("text"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at, texts in text_runs(b["text"]):
                s, first, last = line_words(b"\n".join(texts))
                per = np.array([t.count(b"\n") + 1 for t in texts])
                row = np.repeat(np.arange(at, at + len(texts)), per)
                no = np.arange(len(row)) - np.repeat(np.cumsum(per) - per, per)
                compared = np.flatnonzero(last > first)
                x, y, row = first[compared], last[compared], row[compared]
                varied = y - x >= least_words
                # of two lines within one edit, the shorter one's first or last half is whole in the other
                ends = []
                for size in (y - x, y - x - 1):
                    half, own = size // 2, size.astype(np.uint64) * np.uint64(2)
                    ends += [mixed(s.spans(x, x + half) + own), mixed(s.spans(y - size + half, y) + own + np.uint64(1))]
                named = {"doc_id": b["doc_id"].to_numpy()[row], "key": b["key"].to_numpy()[row], "no": no[compared], "line": s.spans(x, y).view(np.int64), "varied": varied}
                yield pd.DataFrame(named | {c: np.where(varied, h.view(np.int64), 0) for c, h in zip(HALVES, ends, strict=True)})

    lines = stored(keyed.mapInPandas(scan, f"doc_id {doc_type}, key long, no int, line long, varied boolean, {', '.join(f'{c} long' for c in HALVES)}"))
    at = F.struct("doc_id", "key", "no")
    distinct = stored(lines.groupBy("line").agg(F.min(at).alias("at"), F.count("*").alias("n"), F.max("varied").alias("varied"), *[F.min(c).alias(c) for c in HALVES]))
    halves = distinct.where("varied").select("line", F.explode(F.array(*[F.struct(F.col(c).alias("half"), F.lit(c in HALVES[:2]).alias("whole")) for c in HALVES])).alias("h")).select("line", "h.*")
    # lines that only share a half with a word left out are two words apart
    shared = halves.groupBy("half").agg(F.count("*").alias("n"), F.max("whole").alias("whole")).where("n > 1 AND whole")
    likely = halves.join(shared, "half", "left_semi").select("line").distinct().join(distinct.select("line", "at"), "line")
    wanted = likely.groupBy("at.key").agg(F.collect_list(F.struct("line", "at.no", "at.doc_id")).alias("lines"))

    def vary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out, size = [], 0
            for key, text, rows in zip(b["key"], b["text"], b["lines"], strict=True):
                s, first, last = line_words(text.encode())
                for r in rows:
                    x, y = first[r["no"]], last[r["no"]]
                    bare, placed = line_variants(s, x, y)
                    out.append((np.concatenate((s.spans(np.array([x]), np.array([y])), bare, placed)), 2 * (y - x) + 1, r["line"], r["doc_id"], key, r["no"]))
                    size += len(out[-1][0])
                if size > 500_000:
                    yield variant_rows(out)
                    out, size = [], 0
            if out:
                yield variant_rows(out)

    texts = keyed.select("key", "text").join(wanted, "key").dropDuplicates(["key"])
    variants = stored(texts.mapInPandas(vary, f"variant long, kind int, line long, doc_id {doc_type}, key long, no int").select("variant", "kind", "line", at.alias("at")))
    earliest = variants.groupBy("variant").agg(F.count("*").alias("n"), *[F.min(F.when(F.col("kind") == k, F.col("at"))).alias(f"at{k}") for k in range(3)])
    # stored sides leave a join's shuffles bare, so that Spark can split the rows of a very frequent variant or line
    earliest = stored(earliest.where("n > 1").drop("n"))
    # a line meets the variants of longer lines, its variants meet shorter lines, and placed variants each other
    before = F.when(F.col("kind") == 0, F.col("at1")).when(F.col("kind") == 1, F.col("at0")).otherwise(F.col("at2"))
    near = variants.join(earliest, "variant").where(before < F.col("at")).select("line").distinct().withColumn("near", F.lit(True))
    suspects = stored(distinct.select("line", "at", "n").join(near, "line", "left").where("near OR n > 1").drop("n"))
    gone = lines.join(suspects, "line").where(F.col("near") | ~at.eqNullSafe(F.col("at"))).groupBy("key").agg(F.sort_array(F.collect_set("no")).alias("removed"))
    counted = keyed.select("doc_id", "key", F.size(F.split("text", "\n")).cast("long").alias("n_lines"))
    return counted.join(gone, "key", "left").select("doc_id", "key", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def drop_lines(text: Column, removed: Column) -> Column:
    """The text without the lines of the given numbers."""
    # one element that holds both, so that the text is split once and not for every line
    both = F.array(F.struct(F.split(text, "\n").alias("lines"), removed.alias("removed")))

    def rest(x: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(x["lines"]) - 1), x["removed"])
        return F.array_join(F.transform(kept, lambda i: F.get(x["lines"], i)), "\n")

    return F.transform(both, rest)[0]
