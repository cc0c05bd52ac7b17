"""What the departure boards said at past instants, and how good those forecasts were.

Every write of a forecast holds from its request until the next write of the
same train at the same station.  A write is therefore joined only to the grid
instants within that time, never to all instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.functions import servicetime as st
from delaycast.operators import models, snapshots
from delaycast.sources.departures import DEPARTURE_KEY


def forecast_versions(typed_log: DataFrame) -> DataFrame:
    """Every forecast with the time it held: ``valid_from`` up to, but not including, ``valid_to`` (null: still holds).

    Of writes requested at one instant the latest forecast counts.  ``final_date``
    and ``final_sec`` are those of the key's last forecast.
    """
    value = F.struct("expected_ts", "service_date", "train_num", "expected_sec", "mission")
    writes = typed_log.groupBy(*DEPARTURE_KEY, "request_ts").agg(F.max(value).alias("w"))
    key = Window.partitionBy(*DEPARTURE_KEY)
    final = F.max_by("w", F.struct("request_ts", "w")).over(key)
    versions = writes.select("station_id", "w", F.col("request_ts").alias("valid_from"), F.lead("request_ts").over(key.orderBy("request_ts")).alias("valid_to"), final.alias("f"))
    return versions.where("valid_from IS NOT NULL").select(
        "station_id", "w.service_date", "w.train_num", F.col("w.expected_sec").alias("observed_sec"), "w.mission",
        "valid_from", "valid_to", F.col("f.service_date").alias("final_date"), F.col("f.expected_sec").alias("final_sec"),
    )


def rows_as_known(scheduled: DataFrame, versions: DataFrame, begin: int, end: int, step: int,
                  window_sec: int = snapshots.DEFAULT_WINDOW_SEC) -> DataFrame:
    """Feature rows at every grid instant from the forecasts that held then, with the final delay as ``actual``.

    ``scheduled`` holds the stop events without observations.
    """
    rolling = snapshots.rolling_snapshots(scheduled, begin, end, step)
    trip = Window.partitionBy("service_date", "trip_id")
    times = scheduled.select(
        "service_date", "station_id", "train_num", "trip_id", "stop_id", "stop_sequence", "line", "direction_id", "scheduled_sec",
        F.min("scheduled_sec").over(trip).alias("begins"),
        F.when(F.bool_or(F.col("scheduled_sec").isNull()).over(trip), F.lit(end)).otherwise(F.max("scheduled_sec").over(trip)).alias("ends"),
    )
    midnight = F.col("service_date").cast("timestamp_ntz")
    known = times.join(versions, ["service_date", "station_id", "train_num"]).withColumns({
        "since": st.seconds_between(midnight, "valid_from"),
        "until": F.coalesce(st.seconds_between(midnight, "valid_to") - 1, F.lit(end)),
        "delay": (F.col("observed_sec") - F.col("scheduled_sec")).cast("bigint"),
        "actual": F.when(F.col("final_date") == F.col("service_date"), F.col("final_sec") - F.col("scheduled_sec")).cast("bigint"),
        "observed_ts": st.service_timestamp("service_date", "observed_sec"),
        "business_day": st.business_day("service_date"),
    })
    at = lambda low, high: F.explode(st.grid_points(F.greatest("since", low), F.least("until", high), begin, end, step)).alias("snapshot_sec")
    seen = known.where(F.col("observed_sec").isNotNull())
    trail = seen.select("service_date", "line", "stop_id", "delay", at(F.col("observed_sec"), F.col("observed_sec") + (window_sec - 1)))
    stops = known.select("*", at(F.col("begins"), F.col("ends"))).join(
        rolling.select("service_date", "trip_id", "snapshot_sec"), ["service_date", "trip_id", "snapshot_sec"], "left_semi"
    )
    now = st.service_timestamp("service_date", "snapshot_sec")
    return snapshots.upcoming_stops(stops, rolling, trail, now, labeled_only=False, keep=("actual",))


def predict_as_known(rows: DataFrame, predictors: DataFrame) -> DataFrame:
    """``rows`` with ``model_pred`` by the line's newest model that existed at each row's instant."""
    rest = F.struct("model_id", "features", "coefficients", "intercept")
    newest = predictors.groupBy("line", "created_ts").agg(F.max(rest).alias("m"))
    replaced = F.lead("created_ts").over(Window.partitionBy("line").orderBy("created_ts"))
    held = newest.select(F.col("line").alias("model_line"), "created_ts", replaced.alias("replaced_ts"), "m.features", "m.coefficients", "m.intercept")
    now = st.service_timestamp("service_date", "snapshot_sec")
    in_force = (F.col("created_ts") <= now) & (F.col("replaced_ts").isNull() | (F.col("replaced_ts") > now))
    available = [f for f in models.NUMERIC_FEATURES if f in rows.columns]
    out = rows.join(held, (F.col("line") == F.col("model_line")) & in_force, "left")
    return out.withColumn("model_pred", models.predict_column(available)).drop(*held.columns)


def forecast_errors(rows: DataFrame) -> DataFrame:
    """Errors of the board's, the naive and the models' forecasts per line and number of stops ahead."""
    error = lambda c: F.abs(F.col(c) - F.col("actual"))
    predicted = F.col("model_pred").isNotNull()
    wins = F.when(predicted, F.coalesce(error("model_pred") < error("board_pred"), F.lit(False)).cast("int"))
    return rows.where("actual IS NOT NULL").groupBy("line", "sequence_diff").agg(
        F.count("*").alias("n"), F.avg(error("board_pred")).alias("board_mae"), F.avg(error("naive_pred")).alias("naive_mae"),
        F.count("model_pred").alias("n_model"), F.avg(error("model_pred")).alias("model_mae"), F.avg(wins).alias("model_wins"),
    )
