"""Remove every byte string of a given length that occurs more than once.

Strings are grouped by the hash of their least gram, wherever it stands in them,
then by hashes of blocks and last of the whole string.  A string that is alone
in its group is left out of the next pass; those that still share a group at the
end are the repeated ones.  Neighbouring strings with one least gram move
through the passes together.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.fingerprints import byte_codes
from delaycast.llm.repeats import covered, without_repeats


def remove_repeated_bytes(docs: DataFrame, length: int = 400, gram: int = 150) -> DataFrame:
    """What is left of each text without the byte strings of ``length`` that also start anywhere else.

    Texts are UTF-8; a null text is empty and strings never cross documents.
    Strings are judged on the input, overlapping ones included.  Gives doc_id,
    n_bytes, n_removed, n_spans (maximal removed stretches), kept (the bytes
    left, null where nothing was removed) and kept_sha256, one row per input row.
    Equal rows are copies of each other.  Needs a checkpoint folder.
    """

    def cut(text: str, spans: list) -> tuple:
        raw = np.frombuffer(text.encode(), np.uint8)
        gone = covered(spans, len(raw), length)
        kept = raw[~gone].tobytes()
        return len(raw), int(gone.sum()), int(np.diff(gone.astype(np.int8), prepend=0).clip(0).sum()), hashlib.sha256(kept).hexdigest(), kept

    def repeated_first_parts(runs: DataFrame) -> DataFrame:
        twice = runs.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
        return runs.join(twice.select("gram"), "gram", "left_semi")

    schema = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    zero = F.lit(0).cast("long")
    untouched = [F.octet_length("text").cast("long"), zero, zero, F.sha2("text", 256), F.lit(None).cast("binary")]
    return without_repeats(docs, byte_codes, length, gram, (16, 1), repeated_first_parts, cut, schema, untouched)
