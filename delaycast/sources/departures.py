"""Realtime departures: typing the write log and keeping the final forecast per key.

The departure store is keyed by ``(station_id, day_train_num)`` and every poll
rewrites the key.  We keep the append-only log and derive the current table
from it: per key, the write with the latest request instant, ties going to the
later forecast.  ``max`` over a struct led by those two fields is
deterministic, order-independent and partially aggregated map-side, so a hub
station holding a large share of the writes never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.functions import servicetime as st

DEPARTURE_KEY = ("station_id", "day_train_num")

# Columns of the current departures table, in order.
DEPARTURE_COLUMNS = (
    "station_id", "day_train_num", "station_8d", "train_num", "service_date", "expected_sec",
    "expected_ts", "request_ts", "data_freshness", "mission", "terminus", "status",
)


def nan_to_null(c) -> F.Column:
    """The text ``nan`` (written by a stringified missing value) becomes null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.lower(F.trim(col)) != "nan", col)


def typed_log(log: DataFrame) -> DataFrame:
    """Departure write log with typed columns (all text in storage)."""
    return log.select(
        "station_id",
        "day_train_num",
        "station_8d",
        "train_num",
        st.yyyymmdd_to_date("expected_passage_day").alias("service_date"),
        st.service_seconds("expected_passage_time").alias("expected_sec"),
        st.board_timestamp("date").alias("expected_ts"),
        st.day_time_timestamp("request_day", "request_time").alias("request_ts"),
        F.col("data_freshness").try_cast("bigint").alias("data_freshness"),
        nan_to_null("miss").alias("mission"),
        F.col("term").alias("terminus"),
        F.col("etat").alias("status"),
    )


def latest_per_key(typed: DataFrame, count_writes: bool = False) -> DataFrame:
    """Final row per departure key: latest ``request_ts``, ties to the later ``expected_ts``."""
    rest = [c for c in DEPARTURE_COLUMNS if c not in DEPARTURE_KEY and c not in ("request_ts", "expected_ts")]
    value = F.struct("request_ts", "expected_ts", *rest)
    # The ordering repeats every field after the two that decide, so the pick is
    # deterministic even between writes that tie on both instants.
    aggs = [F.max(value).alias("_f")]
    if count_writes:
        aggs.append(F.count(F.lit(1)).alias("n_writes"))
    out = typed.groupBy(*DEPARTURE_KEY).agg(*aggs)
    cols = [F.col(c) if c in DEPARTURE_KEY else F.col(f"_f.{c}").alias(c) for c in DEPARTURE_COLUMNS]
    if count_writes:
        cols.append(F.col("n_writes"))
    return out.select(*cols)


def final_departures(log: DataFrame) -> DataFrame:
    """Current departures table (one typed row per key) with ``n_writes``."""
    return latest_per_key(typed_log(log), count_writes=True)


def observations(final: DataFrame) -> DataFrame:
    """Final departures shaped as observations joinable to stop events."""
    return final.select(
        "service_date",
        "station_id",
        "train_num",
        F.col("expected_sec").alias("observed_sec"),
        "expected_ts",
        "mission",
        "terminus",
        "status",
        "data_freshness",
        F.lit(True).alias("found"),
    )


def log_day_span(log: DataFrame) -> DataFrame:
    """The service days covered by a departure log, one row per day (lazy)."""
    d = st.yyyymmdd_to_date("expected_passage_day")
    return (
        log.agg(F.min(d).alias("lo"), F.max(d).alias("hi"))
        .where(F.col("lo").isNotNull())
        .select(F.explode(F.sequence("lo", "hi")).alias("service_date"))
    )
