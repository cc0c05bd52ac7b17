"""GTFS timetable: merging feed downloads by key and typing the result.

Each GTFS table may hold several feed downloads (``feed_date``).  The merged
timetable keeps, per table and primary key, the row of the latest feed; keys
absent from a later feed keep their older row and verbatim copies count once.
Merging is one hash aggregation per table (``max`` of a struct led by
``feed_date``), so it partially aggregates map-side and never sorts a table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.functions import servicetime as st
from delaycast.sources.tables import WEEKDAYS, read_table

# Primary key of every GTFS table, used to merge feed downloads.
GTFS_KEYS: dict[str, tuple[str, ...]] = {
    "agency": ("agency_id",),
    "routes": ("route_id",),
    "stops": ("stop_id",),
    "calendar": ("service_id",),
    "calendar_dates": ("service_id", "date", "exception_type"),
    "trips": ("trip_id",),
    "stop_times": ("trip_id", "stop_sequence"),
}

# Tables a feed needs before its trips can be resolved to days and stops.
REQUIRED_TABLES = ("calendar", "calendar_dates", "stop_times", "stops", "trips")


def merge_feeds(raw: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Latest-feed row per key; older rows survive only for keys the newer feed omits."""
    rest = [c for c in raw.columns if c not in key and c != "feed_date"]
    latest = F.max(F.struct(F.col("feed_date"), *[F.col(c) for c in rest])).alias("_m")
    return raw.groupBy(*key).agg(latest).select(*key, "_m.feed_date", *[f"_m.{c}" for c in rest])


def type_table(name: str, df: DataFrame) -> DataFrame:
    """Cast one merged GTFS table to declared types; bad text becomes null."""
    if name == "routes":
        return df.withColumn("route_type", F.col("route_type").try_cast("int"))
    if name == "stops":
        return df.withColumns({
            "stop_lat": F.col("stop_lat").try_cast("double"),
            "stop_lon": F.col("stop_lon").try_cast("double"),
            "location_type": F.col("location_type").try_cast("int"),
        })
    if name == "calendar":
        return df.withColumns({
            "start_date": st.yyyymmdd_to_date("start_date"),
            "end_date": st.yyyymmdd_to_date("end_date"),
            **{d: F.trim(F.col(d)) == "1" for d in WEEKDAYS},
        })
    if name == "calendar_dates":
        return df.withColumns({
            "date": st.yyyymmdd_to_date("date"),
            "exception_type": F.col("exception_type").try_cast("int"),
        })
    if name == "trips":
        return df.withColumn("direction_id", F.col("direction_id").try_cast("int"))
    if name == "stop_times":
        return df.withColumns({
            "stop_sequence": F.col("stop_sequence").try_cast("int"),
            "arrival_sec": st.service_seconds("arrival_time"),
            "departure_sec": st.service_seconds("departure_time"),
            "pickup_type": F.col("pickup_type").try_cast("int"),
            "drop_off_type": F.col("drop_off_type").try_cast("int"),
        })
    return df


# A merged row is rejected when one of these typed columns comes out null.
REJECT_IF_NULL: dict[str, tuple[str, ...]] = {
    "stop_times": ("stop_sequence", "departure_sec"),
    "calendar": ("start_date", "end_date"),
    "calendar_dates": ("date", "exception_type"),
}


@dataclass
class Timetable:
    """The merged, typed timetable read from raw GTFS tables.

    ``raw`` maps each short table name to its raw (all-text, multi-feed)
    DataFrame.  Properties are merged and typed lazily.
    """

    raw: dict[str, DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Timetable":
        return cls({t: read_table(spark, root, f"gtfs_{t}") for t in GTFS_KEYS})

    def merged(self, name: str) -> DataFrame:
        return type_table(name, merge_feeds(self.raw[name], GTFS_KEYS[name]))

    @cached_property
    def agency(self) -> DataFrame:
        return self.merged("agency")

    @cached_property
    def routes(self) -> DataFrame:
        return self.merged("routes").withColumn("line", F.col("route_short_name"))

    @cached_property
    def stops(self) -> DataFrame:
        return self.merged("stops")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.merged("calendar")

    @cached_property
    def calendar_dates(self) -> DataFrame:
        return self.merged("calendar_dates")

    @cached_property
    def trips(self) -> DataFrame:
        return self.merged("trips").withColumn("train_num", st.train_num_of_trip("trip_id"))

    @cached_property
    def stop_times(self) -> DataFrame:
        return self.merged("stop_times")


def feed_check(raw: dict[str, DataFrame]) -> DataFrame:
    """Per feed download: tables present, required tables missing, completeness."""
    found = None
    for name, df in raw.items():
        part = df.select("feed_date").distinct().withColumn("table_name", F.lit(name))
        found = part if found is None else found.unionByName(part)
    required = F.array(*[F.lit(t) for t in REQUIRED_TABLES])
    out = (
        found.groupBy("feed_date")
        .agg(F.array_sort(F.collect_set("table_name")).alias("present"))
        .withColumn("missing", F.array_sort(F.array_except(required, F.col("present"))))
        .withColumn("complete", F.size("missing") == 0)
    )
    return out


def read_raw_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, f"gtfs_{t}") for t in GTFS_KEYS}



def read_gtfs_csv(spark: SparkSession, folder: str, table: str, feed_date: str) -> DataFrame:
    """One GTFS ``<table>.txt`` file read as text, columns matched by header name.

    Columns the file lacks come out null; extra columns are ignored; the feed
    is tagged with ``feed_date``.
    """
    import os

    from delaycast.sources.tables import SCHEMAS

    df = spark.read.option("header", True).option("inferSchema", False).csv(os.path.join(folder, f"{table}.txt"))
    wanted = [f.name for f in SCHEMAS[f"gtfs_{table}"].fields if f.name != "feed_date"]
    present = set(df.columns)
    return df.select(
        *[(F.col(c) if c in present else F.lit(None)).cast("string").alias(c) for c in wanted],
        F.lit(feed_date).alias("feed_date"),
    )
