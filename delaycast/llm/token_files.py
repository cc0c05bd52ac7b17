"""Token ids as flat binary files with document offsets.

A token set is a folder of numbered parts in ascending document order:

* ``NNNNN.ids``      unsigned little-endian token ids, 2 bytes each if the
                     vocabulary has at most 65,536 ids and 4 bytes if not;
* ``NNNNN.offsets``  unsigned 64-bit: where each document starts in the part,
                     then the part's length;
* ``NNNNN.docs``     signed 64-bit document ids (the least value: null).

Where a part starts in the whole is a prefix sum over the parts' lengths.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from delaycast.llm.common import whole_text
from delaycast.llm.wordbpe import ChunkEncoder, byte_letters, load_spec

NULL_ID = np.iinfo(np.int64).min
PARTS_SCHEMA = "part int, n_docs long, n_ids long, id_bytes int"
#: Bytes of ids that are gathered before they go to the file.
WRITE_BYTES = 4 << 20


def storage(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    if re.match(r"file:|/", folder):
        return pafs.LocalFileSystem(), re.sub(r"^file:/*", "/", folder)
    return pafs.FileSystem.from_uri(folder)


@lru_cache(maxsize=2)
def library_encoder(path: str) -> tuple[ChunkEncoder, int]:
    """An encoder whose words are merged by the tokenizers library, and the vocabulary's size."""
    spec = load_spec(path)
    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model
    letters = dict(enumerate(byte_letters()))

    def merge(words: list[str]) -> Iterator[bytes]:
        for w in words:
            ids = [t.id for t in model.tokenize(w if w.isascii() and w.isalnum() else w.encode().decode("latin-1").translate(letters))]
            yield struct.pack(f"<{len(ids)}I", *ids)

    return ChunkEncoder(spec, merge), tokenizer.get_vocab_size()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the parts to a new folder.

    ``doc_id`` must be an integer column.  Null ids come first, rows with one id
    follow each other, null texts are empty; each row is one document.  Returns
    one row per part.  A part appears under its name only when it is complete,
    so tasks may run again or twice.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, vocabulary = library_encoder(tokenizer_file)
        width = np.dtype("<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4")
        part, (fs, root), attempt = TaskContext.get().partitionId(), storage(folder), uuid.uuid4().hex
        fs.create_dir(root, recursive=True)
        ids_name, end = f"{root}/{part:05d}", np.array([end_id], width)
        starts, names = [0], []
        with fs.open_output_stream(f"{ids_name}.ids.{attempt}") as out:
            held: list[np.ndarray] = []
            size = 0
            for b in batches:
                for doc_id, ids in zip(b["doc_id"], encoder.encode(b["text"]), strict=True):
                    held += [ids.astype(width), end]
                    size += (len(ids) + 1) * width.itemsize
                    starts.append(starts[-1] + len(ids) + 1)
                    names.append(doc_id)
                    if size >= WRITE_BYTES:
                        out.write(np.concatenate(held).tobytes())
                        held, size = [], 0
            if held:
                out.write(np.concatenate(held).tobytes())
        for kind, values in (("offsets", np.array(starts, "<u8")), ("docs", np.array(names, "<i8"))):
            with fs.open_output_stream(f"{ids_name}.{kind}.{attempt}") as out:
                out.write(values.tobytes())
        for kind in ("docs", "offsets", "ids"):
            fs.move(f"{ids_name}.{kind}.{attempt}", f"{ids_name}.{kind}")
        yield pd.DataFrame({"part": [part], "n_docs": [len(names)], "n_ids": [starts[-1]], "id_bytes": [width.itemsize]})

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"), whole_text().alias("text"))
    # the text's hash splits the rows of an id that is null or repeated very often
    order = ["doc_id", F.xxhash64("text")]
    parts = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(run, PARTS_SCHEMA)
    parts.write.parquet(f"{folder}/parts")
    return docs.sparkSession.read.schema(PARTS_SCHEMA).parquet(f"{folder}/parts")


def mapped(fs: pafs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """The file's numbers: memory-mapped if it is local, read if not."""
    if fs.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with fs.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype)


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """One row per document from the files: where it starts in the whole set, its length and the CRC-32 of its ids.

    The checksum is over the ids as little-endian unsigned 32-bit integers,
    whatever their width in the file.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = storage(folder)
        for part, base, width in (x for b in batches for x in zip(b["part"], b["base"], b["id_bytes"], strict=True)):
            ids = mapped(fs, f"{root}/{part:05d}.ids", f"<u{width}")
            starts = mapped(fs, f"{root}/{part:05d}.offsets", "<u8").astype("i8")
            names = mapped(fs, f"{root}/{part:05d}.docs", "<i8")
            for a in range(0, len(names), 10_000):
                at = starts[a : a + 10_001]
                sums = [zlib.crc32(ids[x:y].astype("<u4").tobytes()) for x, y in zip(at[:-1], at[1:], strict=True)]
                yield pd.DataFrame({"doc_id": names[a : a + 10_000], "start": base + at[:-1], "n_tokens": np.diff(at), "ids_crc32": sums})

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    rows = placed.repartition(int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part").mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.withColumn("doc_id", F.when(F.col("doc_id") != NULL_ID, F.col("doc_id")))
