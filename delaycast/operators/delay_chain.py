"""Delays predicted stop by stop: each stop's delay follows from the one before.

A line's step model says how delay passes from one stop to the next:
``delay = a + b * previous delay + c * scheduled seconds between the stops``.
A prediction starts at a trip's last observed stop and applies the step once
per stop, using only what was observed up to that point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.operators.events import previous_stop_delay
from delaycast.operators.models import fit_by_line


def step_models(se: DataFrame) -> DataFrame:
    """Per line, least squares of a stop's delay on the previous stop's delay and the hop between them."""
    steps = previous_stop_delay(se, "line", "scheduled_sec").where(F.col("delay").isNotNull() & F.col("prev_delay").isNotNull())
    hop = F.col("scheduled_sec") - F.col("prev_scheduled_sec")
    return fit_by_line(steps, [F.col("prev_delay").cast("double"), hop.cast("double")], F.col("delay").cast("double"))


def recursive_prediction(se: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` (training rows) with the delay that the step models carry forward from the last observed stop.

    A trip's stops travel as one short array, so a target needs no row per hop.
    Null when the line has no step model or a scheduled time on the way is missing.
    """
    stops = F.sort_array(F.collect_list(F.struct(F.col("stop_sequence").alias("at"), F.col("scheduled_sec").alias("sec"))))
    trips = se.where(F.col("stop_sequence").isNotNull()).groupBy("service_date", "trip_id").agg(stops.alias("_stops"))
    hops = F.transform("_stops", lambda x, i: F.struct(x["at"].alias("at"), (x["sec"] - F.get("_stops", i - 1)["sec"]).cast("double").alias("hop")))
    trips = trips.select("service_date", "trip_id", hops.alias("_hops"))
    models = step_models(se).select("line", "intercept", "coefficients")
    anchor = F.col("stop_sequence") - F.col("sequence_diff")
    ahead = F.filter("_hops", lambda x: (x["at"] > anchor) & (x["at"] <= F.col("stop_sequence")))
    carried = F.aggregate(
        ahead, F.col("last_observed_delay").cast("double"),
        lambda delay, x: F.col("intercept") + F.get("coefficients", F.lit(0)) * delay + F.get("coefficients", F.lit(1)) * x["hop"],
    )
    return targets.join(trips, ["service_date", "trip_id"], "left").join(models, "line", "left").select(
        "service_date", "snapshot_sec", "trip_id", "stop_sequence", "line", "label", "naive_pred", carried.alias("recursive_pred")
    )
