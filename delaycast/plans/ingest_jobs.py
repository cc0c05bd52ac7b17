"""Ingest jobs: departure boards, the departures table, station lists, timetable feeds.

The departures table lives at ``<base>/departures`` partitioned by service day
and bucket of stations and holds, per (station_id, day_train_num), the latest forecast.  Board
ingestion keeps an append-only log of parsed rows (``<base>/board_log``), sets
malformed responses and rejected trains aside (``<base>/quarantine``) and
rewrites only the buckets it touches.  Rerunning it on the same
responses changes nothing.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.session import scratch_path
from delaycast.sources import boards, departures, gtfs, stations, store
from delaycast.plans.sql_common import TIMETABLE_CTES, with_ctes
from delaycast.sources.tables import read_table


def board_xml_parse(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """One row per listed train of each distinct well-formed response; malformed ones set aside."""
    responses = read_table(spark, root, "board_responses")
    trains, malformed = boards.parse_boards(responses)
    q = quarantine_path or scratch_path(spark, "board_quarantine")
    malformed.write.mode("append").parquet(os.path.join(q, "malformed"))
    return trains.select(*boards.PARSED_COLUMNS)


def _append_new_log_rows(spark: SparkSession, parsed: DataFrame, log_path: str) -> None:
    """Append all parsed trains not yet in the log (idempotent on rerun)."""
    rows = parsed.withColumn("request_date", F.to_date("request_ts"))
    current = store.read_if_exists(spark, log_path)
    if current is not None:
        key = [*boards.RESPONSE_KEY, "position"]
        touched = rows.select("request_date").distinct()
        existing = current.join(touched, "request_date", "left_semi").select(*key)
        rows = rows.join(existing, key, "left_anti")
    rows.write.mode("append").partitionBy("request_date").parquet(log_path)


def _append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows whose key isn't stored yet; null keys count as equal."""
    current = store.read_if_exists(spark, path)
    if current is not None:
        known = current.select(*[F.col(c).alias(f"_{c}") for c in key]).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
        rows = rows.join(known, reduce(lambda a, b: a & b, same), "left_anti")
    rows.write.mode("append").parquet(path)


def ingest_boards(spark: SparkSession, responses: DataFrame, base: str) -> None:
    """Parse, enrich and upsert a batch of board responses into the departures table under ``base``.

    The latest forecast per key wins, so a batch that is applied again changes nothing.
    """
    trains, malformed = boards.parse_boards(responses)
    # XML parsing is the expensive step and its output feeds four writes, so
    # keep it for the duration of this batch (recomputed if an executor is lost).
    trains = trains.persist()
    try:
        deps, rejected = boards.enrich_trains(trains)
        q = os.path.join(base, "quarantine")
        _append_new(spark, malformed, os.path.join(q, "malformed"), ["station_8d", "request_ts", "body"])
        _append_new(spark, rejected, os.path.join(q, "rejected_trains"), [*boards.RESPONSE_KEY, "position"])
        _append_new_log_rows(spark, trains, os.path.join(base, "board_log"))
        stage = os.path.join(base, "stage", f"batch={uuid.uuid4().hex}")
        store.upsert_buckets(
            spark, deps.select(*departures.DEPARTURE_COLUMNS), os.path.join(base, "departures"), stage,
            boards.upsert_departures,
        )
        store.remove_stage(spark, stage)
    finally:
        trains.unpersist()


def initialise_departures(spark: SparkSession, log: DataFrame, base: str) -> None:
    """Seed the departures table from the final departures of a write log."""
    current = departures.latest_per_key(departures.typed_log(log))
    store.overwrite_buckets(current, os.path.join(base, "departures"))


DEPARTURES_SCHEMA = (
    "station_id string, day_train_num string, station_8d string, train_num string, expected_sec int, "
    "expected_ts timestamp_ntz, request_ts timestamp_ntz, data_freshness bigint, mission string, terminus string, "
    "status string, service_date date"
)


def read_departures(spark: SparkSession, base: str) -> DataFrame:
    """The departures table under ``base`` (empty when nothing was ingested yet)."""
    t = store.read_or_empty(spark, os.path.join(base, "departures"), DEPARTURES_SCHEMA)
    return t.select(*[F.col(c).cast("date") if c == "service_date" else F.col(c) for c in departures.DEPARTURE_COLUMNS])


def board_ingest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Seed departures from the write log, ingest all landed boards, return the departures table."""
    base = base or scratch_path(spark, "board_ingest")
    initialise_departures(spark, read_table(spark, root, "departure_log"), base)
    ingest_boards(spark, read_table(spark, root, "board_responses"), base)
    return read_departures(spark, base)


def station_list_scan(spark: SparkSession, root: str, names: list[str] | None = None,
                      gtfs_format: bool = False) -> DataFrame:
    """Named station lists as one row per list and station code (optionally 7-digit codes)."""
    return stations.station_list_scan(read_table(spark, root, "station_lists"), names, gtfs_format)


STATION_LIST_SCAN_SQL = """
SELECT DISTINCT list_name, c AS station_code FROM (
  SELECT list_name, regexp_replace(unnest(string_split(codes, ',')), '^\\s+|\\s+$', '', 'g') AS c FROM station_lists)
WHERE c <> ''
"""


def stations_on_lines(spark: SparkSession, root: str, lines: list[str] | None = None) -> DataFrame:
    """Stations flagged for any requested line in the line-membership export."""
    return stations.stations_on_lines(read_table(spark, root, "station_lines"), lines)


STATIONS_ON_LINES_SQL = """
WITH f AS (
  SELECT code_uic, trim(libelle_point_arret) AS name,
         list_filter([CASE WHEN trim(c) = '1' THEN 'C' END, CASE WHEN trim(d) = '1' THEN 'D' END,
                      CASE WHEN trim(e) = '1' THEN 'E' END, CASE WHEN trim(h) = '1' THEN 'H' END,
                      CASE WHEN trim(j) = '1' THEN 'J' END, CASE WHEN trim(k) = '1' THEN 'K' END,
                      CASE WHEN trim(n) = '1' THEN 'N' END, CASE WHEN trim(p) = '1' THEN 'P' END,
                      CASE WHEN trim(u) = '1' THEN 'U' END], lambda x: x IS NOT NULL) AS ls
  FROM station_lines)
SELECT code_uic, CASE WHEN regexp_full_match(code_uic, '\\d{8}') THEN substr(code_uic, 1, 7) END AS station_id,
       min(name) AS name, list_sort(list_distinct(flatten(list(ls)))) AS lines
FROM f WHERE len(ls) > 0 GROUP BY code_uic
"""


def timetable_refresh(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Check each landed feed, keep raw feeds by feed_date, merge by key, type, write a new version.

    Returns one row per GTFS table with feed count, distinct rows read, merged
    rows kept and merged rows rejected (those that fail typing, quarantined
    with the reason).
    """
    base = base or scratch_path(spark, "timetable")
    raw = gtfs.read_raw_feeds(spark, root)
    version = uuid.uuid4().hex[:12]
    gtfs.feed_check(raw).write.mode("overwrite").parquet(os.path.join(base, "feed_check", f"v={version}"))
    summaries = []
    for name, df in raw.items():
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed_date").parquet(
            os.path.join(base, "raw", name)
        )
        typed = gtfs.type_table(name, gtfs.merge_feeds(df.distinct(), gtfs.GTFS_KEYS[name]))
        bad_cols = gtfs.REJECT_IF_NULL.get(name, ())
        reason = F.lit(None).cast("string")
        for c in reversed(bad_cols):
            reason = F.when(F.col(c).isNull(), F.lit(f"{c} does not parse")).otherwise(reason)
        typed = typed.withColumn("_reason", reason)
        typed.write.mode("overwrite").parquet(os.path.join(base, "staging", f"v={version}", name))
        staged = spark.read.parquet(os.path.join(base, "staging", f"v={version}", name))
        staged.where(F.col("_reason").isNull()).drop("_reason").write.mode("overwrite").parquet(
            os.path.join(base, "merged", f"v={version}", name)
        )
        staged.where(F.col("_reason").isNotNull()).write.mode("overwrite").parquet(
            os.path.join(base, "quarantine", f"v={version}", name)
        )
        counts = staged.agg(
            F.count_if(F.col("_reason").isNull()).alias("rows_merged"),
            F.count_if(F.col("_reason").isNotNull()).alias("rows_rejected"),
        )
        inputs = df.distinct().agg(
            F.count_distinct("feed_date").alias("feeds"), F.count(F.lit(1)).alias("rows_in")
        )
        summaries.append(
            inputs.crossJoin(counts).select(F.lit(name).alias("table_name"), "feeds", "rows_in", "rows_merged", "rows_rejected")
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def _refresh_sql_part(name: str, bad: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, (SELECT count(DISTINCT feed_date) FROM gtfs_{name}) AS feeds, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM gtfs_{name})) AS rows_in, "
        f"count(*) FILTER (WHERE NOT ({bad})) AS rows_merged, count(*) FILTER (WHERE {bad}) AS rows_rejected "
        f"FROM m_{name}"
    )


TIMETABLE_REFRESH_SQL = with_ctes(TIMETABLE_CTES) + "\n" + "\nUNION ALL\n".join([
    _refresh_sql_part("agency", "false"),
    _refresh_sql_part("routes", "false"),
    _refresh_sql_part("stops", "false"),
    _refresh_sql_part("calendar", "start_date IS NULL OR end_date IS NULL"),
    _refresh_sql_part("calendar_dates", "date IS NULL OR exception_type IS NULL"),
    _refresh_sql_part("trips", "false"),
    _refresh_sql_part("stop_times", "stop_sequence IS NULL OR departure_sec IS NULL"),
])
