"""The timetable as it stood after each feed, kept once and read back for any feed.

A merged row holds from the feed that brings it until a later feed brings its key
again.  Each GTFS table is stored with that time, so a version costs only the
rows that changed, and the rows in force lie in a partition of their own.  A
refresh writes a new folder and then names it in ``versions``; readers use the
newest folder named there, so they never see a half-written timetable.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaycast.sources.gtfs import GTFS_KEYS, Timetable, type_table
from delaycast.sources.tables import SCHEMAS


def row_versions(raw: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Each feed's row per key, with the feed that replaces it (``until``; null: in force)."""
    rest = [c for c in raw.columns if c not in key and c != "feed_date"]
    rows = raw.groupBy(*key, "feed_date").agg(F.max(F.struct(*rest)).alias("r"))
    until = F.lead("feed_date").over(Window.partitionBy(*key).orderBy("feed_date"))
    return rows.select(*key, "feed_date", *[f"r.{c}" for c in rest], until.alias("until"))


def store_timetable(raw: dict[str, DataFrame], base: str) -> list[str]:
    """Store all feeds of the raw tables below ``base`` and return their dates in order."""
    run = uuid.uuid4().hex[:12]
    feeds = None
    for name, df in raw.items():
        versions = type_table(name, row_versions(df, GTFS_KEYS[name]))
        versions.withColumn("in_force", F.col("until").isNull()).write.partitionBy("in_force").parquet(os.path.join(base, "history", run, name))
        dates = df.select("feed_date").distinct()
        feeds = dates if feeds is None else feeds.unionByName(dates)
    found = sorted(r.feed_date for r in feeds.distinct().collect() if r.feed_date is not None)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark = feeds.sparkSession
    spark.createDataFrame([(run, now, found)], "run string, stored_ts timestamp_ntz, feeds array<string>").coalesce(1).write.mode("append").parquet(os.path.join(base, "versions"))
    return found


class StoredTimetable(Timetable):
    """The timetable stored below ``base``: the one in force, or as it stood after the feed of ``feed_date``."""

    def __init__(self, spark: SparkSession, base: str, feed_date: str | None = None):
        super().__init__({})
        newest = spark.read.parquet(os.path.join(base, "versions")).orderBy(F.desc("stored_ts"), "run").first()
        self.spark, self.folder, self.feed_date = spark, os.path.join(base, "history", newest.run), feed_date

    def merged(self, name: str) -> DataFrame:
        typed = type_table(name, self.spark.createDataFrame([], SCHEMAS[f"gtfs_{name}"])).schema
        rows = self.spark.read.schema(typed.add("until", "string").add("in_force", "string")).parquet(os.path.join(self.folder, name))
        if self.feed_date is None:
            rows = rows.where(F.col("in_force") == "true")
        else:
            rows = rows.where((F.col("feed_date") <= self.feed_date) & (F.col("until").isNull() | (F.col("until") > self.feed_date)))
        return rows.drop("until", "in_force")
