"""Remove every passage of a given number of words that occurs more than once.

A count-min sketch comes first: partitions count window fingerprints in cells,
the counts are added up, and a cell's sum is never below the count of a window
in it.  Only windows in cells with two or more go on to the exact comparison,
so none is lost.  A window is counted by its least gram, which equal windows
share and which neighbouring windows mostly have in common.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.common import WORD
from delaycast.llm.fingerprints import word_codes
from delaycast.llm.repeats import covered, without_repeats

#: Cells of the sketch. It is a table spread over the cluster with a row per cell in use.
SKETCH_CELLS = 1 << 40


def remove_repeated_passages(docs: DataFrame, words: int = 35, gram: int = 10, cells: int = SKETCH_CELLS) -> DataFrame:
    """What is left of each text without the windows of ``words`` words that also start anywhere else.

    Words are compared unchanged; a null text has none and windows never cross
    documents.  Windows are judged on the input, overlapping ones included.
    Gives doc_id, n_words, n_removed, kept (the words left joined by one space,
    null where nothing was removed) and kept_sha256, one row per input row.
    Equal rows are copies of each other.  Needs a checkpoint folder.
    """

    def cut(text: str, spans: list) -> tuple:
        found = text.encode().split()
        gone = covered(spans, len(found), words)
        kept = b" ".join([w for w, g in zip(found, gone.tolist(), strict=True) if not g])
        return len(found), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()

    def estimated_repeats(runs: DataFrame) -> DataFrame:
        placed = runs.withColumn("cell", F.pmod("gram", F.lit(cells)))
        sketch = placed.groupBy("cell").agg(F.count("*").alias("estimate")).where("estimate > 1")
        return placed.join(sketch.select("cell"), "cell", "left_semi").drop("cell")

    joined = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    untouched = [F.regexp_count("text", F.lit(WORD)).cast("long"), F.lit(0).cast("long"), F.sha2(joined, 256), F.lit(None).cast("string")]
    return without_repeats(docs, word_codes, words, gram, (1,), estimated_repeats, cut, "n_words long, n_removed long, kept_sha256 string, kept string", untouched)
