"""Landed GTFS zip archives unpacked into feed rows.

Each archive is one feed download named after its file (``<feed>.zip``).  A
zip is not splittable, so one task unpacks one archive; many landed archives
spread over many tasks.  Rows come out as ``(feed, table_name, row_number,
fields)`` with ``fields`` mapping each CSV header to its text, so a table is
later selected by header name whatever the column order of the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from delaycast.session import use_small_batches

ARCHIVE_ROW_SCHEMA = "feed string, table_name string, row_number long, fields map<string,string>"


#: CSV records that a task hands on at once.
RECORDS = 5_000


def _make_unpacker(records: int = RECORDS):
    """The per-partition unzip function, self-contained so executors need no package install.

    Members are read as streams: a task holds its packed archive and a few records.
    """

    def unpack(batches):
        import csv
        import io
        import itertools
        import os
        import zipfile

        import pyarrow as pa

        def rows_of(member, feed, table):
            # lines end in line feeds only, so that other line ends within quotes stay as they are
            reader = csv.DictReader(io.TextIOWrapper(member, encoding="utf-8-sig", newline="\n"))
            for start in itertools.count(0, records):
                fields = [[(k, v if v is not None else "") for k, v in rec.items() if k is not None] for rec in itertools.islice(reader, records)]
                if not fields:
                    return
                n = len(fields)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([feed] * n, pa.string()), pa.array([table] * n, pa.string()), pa.array(range(start, start + n), pa.int64()),
                     pa.array(fields, pa.map_(pa.string(), pa.string()))],
                    ["feed", "table_name", "row_number", "fields"],
                )

        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                feed = os.path.basename(path.as_py())
                if feed.lower().endswith(".zip"):
                    feed = feed[:-4]
                with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as zf:
                    for name in zf.namelist():
                        if name.lower().endswith(".txt"):
                            with zf.open(name) as member:
                                yield from rows_of(member, feed, os.path.basename(name)[:-4])

    return unpack


def read_gtfs_archives(spark: SparkSession, path_glob: str) -> DataFrame:
    """One row per CSV record of every ``.txt`` member of every landed archive."""
    try:
        files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        # no archive has landed yet
        return spark.createDataFrame([], ARCHIVE_ROW_SCHEMA)
    use_small_batches(spark)
    return files.mapInArrow(_make_unpacker(), ARCHIVE_ROW_SCHEMA)


def archive_table(rows: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """The rows of one GTFS table as text columns chosen by header name, tagged with their feed."""
    t = rows.where(F.col("table_name") == table)
    return t.select(*[F.col("fields").getItem(c).alias(c) for c in columns], F.col("feed").alias("feed_date"))
