"""Declared schemas and readers for the stored input tables.

Every input is read with a declared schema (never inferred) from
``<root>/<name>.parquet``; the root can be any Hadoop-compatible path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

SCHEMAS: dict[str, StructType] = {
    "gtfs_agency": _strings("agency_id", "agency_name", "agency_url", "agency_timezone", "agency_lang", "feed_date"),
    "gtfs_routes": _strings(
        "route_id", "agency_id", "route_short_name", "route_long_name", "route_desc",
        "route_type", "route_url", "route_color", "route_text_color", "feed_date",
    ),
    "gtfs_stops": _strings(
        "stop_id", "stop_name", "stop_desc", "stop_lat", "stop_lon", "zone_id",
        "stop_url", "location_type", "parent_station", "feed_date",
    ),
    "gtfs_calendar": _strings("service_id", *WEEKDAYS, "start_date", "end_date", "feed_date"),
    "gtfs_calendar_dates": _strings("service_id", "date", "exception_type", "feed_date"),
    "gtfs_trips": _strings("trip_id", "route_id", "service_id", "trip_headsign", "direction_id", "block_id", "feed_date"),
    "gtfs_stop_times": _strings(
        "trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence",
        "stop_headsign", "pickup_type", "drop_off_type", "feed_date",
    ),
    "departure_log": _strings(
        "station_id", "day_train_num", "station_8d", "train_num", "date",
        "expected_passage_day", "expected_passage_time", "request_day", "request_time",
        "data_freshness", "miss", "term", "etat",
    ),
    "board_responses": StructType([
        StructField("station_8d", StringType()),
        StructField("request_ts", TimestampNTZType()),
        StructField("landed_ts", TimestampNTZType()),
        StructField("body", StringType()),
    ]),
    "station_lines": _strings(
        "code_uic", "libelle_point_arret", "train", "rer", "tram", "bus", "a", "b", "c", "d", "e",
        "h", "j", "k", "l", "n", "p", "r", "u", "t4", "ter",
    ),
    "station_lists": _strings("list_name", "codes"),
    "predictors": StructType([
        StructField("model_id", LongType()),
        StructField("created_ts", TimestampNTZType()),
        StructField("line", StringType()),
        StructField("training_start", StringType()),
        StructField("training_end", StringType()),
        StructField("features", ArrayType(StringType())),
        StructField("coefficients", ArrayType(DoubleType())),
        StructField("intercept", DoubleType()),
        StructField("steps", ArrayType(StringType())),
        StructField("library_version", StringType()),
        StructField("delay_threshold", IntegerType()),
        StructField("model_path", StringType()),
        StructField("scores", StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
