"""Stop events: scheduled stops of running trips matched to their final observation.

A stop event is one merged stop time of a trip whose service runs on service
day d.  Its observation is the final departure of the same service day,
station and train number.  The match is a left equi-join on
``(service_date, station_id, train_num)``: fine-grained keys, so a hub station
spreads over many tasks, and every stop event sharing a key gets the
observation (a train calling twice at one station matches both calls).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.functions import servicetime as st
from delaycast.operators.schedule import DaySelection, services_on_days
from delaycast.sources.departures import observations
from delaycast.sources.gtfs import Timetable

STOP_EVENT_COLUMNS = (
    "service_date", "trip_id", "stop_id", "stop_name", "station_id", "train_num", "line",
    "direction_id", "stop_sequence", "scheduled_sec", "observed_sec", "scheduled_ts",
    "observed_ts", "delay", "mission", "data_freshness", "business_day", "trip_stop_count",
)


def scheduled_stops(tt: Timetable, days: DaySelection = None, weekday_flags: bool = True) -> DataFrame:
    """Stop events without observations: stop times of trips running on each day."""
    runs = services_on_days(tt, days, weekday_flags)
    trips = tt.trips.select("trip_id", "route_id", "service_id", "direction_id", "train_num", "trip_headsign")
    return (
        tt.stop_times.select("trip_id", "stop_id", "stop_sequence", F.col("departure_sec").alias("scheduled_sec"))
        .join(trips, "trip_id")
        .join(runs, "service_id")
        .join(tt.routes.select("route_id", "line", "route_long_name"), "route_id", "left")
        .join(tt.stops.select("stop_id", "stop_name"), "stop_id", "left")
        .withColumn("station_id", st.station_of_stop("stop_id"))
    )


def attach_observations(sched: DataFrame, final: DataFrame) -> DataFrame:
    """Left-join each scheduled stop to its final departure."""
    obs = observations(final)
    return sched.join(obs, ["service_date", "station_id", "train_num"], "left")


def stop_events(
    tt: Timetable,
    final: DataFrame,
    days: DaySelection = None,
    weekday_flags: bool = True,
) -> DataFrame:
    """The day matrix: every stop event of the selected days with its final observation."""
    se = attach_observations(scheduled_stops(tt, days, weekday_flags), final)
    trip = Window.partitionBy("service_date", "trip_id")
    return se.select(
        "service_date", "trip_id", "stop_id", "stop_name", "station_id", "train_num", "line",
        "direction_id", "stop_sequence", "scheduled_sec", "observed_sec",
        st.service_timestamp("service_date", "scheduled_sec").alias("scheduled_ts"),
        st.service_timestamp("service_date", "observed_sec").alias("observed_ts"),
        (F.col("observed_sec") - F.col("scheduled_sec")).cast("bigint").alias("delay"),
        "mission", "data_freshness",
        st.business_day("service_date").alias("business_day"),
        F.count(F.lit(1)).over(trip).cast("int").alias("trip_stop_count"),
    )


def schedule_realtime_join(tt: Timetable, final: DataFrame, days: DaySelection = None) -> DataFrame:
    """Each scheduled stop with its observation (if any) and a found flag."""
    se = attach_observations(scheduled_stops(tt, days), final)
    return se.select(
        "service_date", "trip_id", "stop_sequence", "station_id", "train_num", "scheduled_sec",
        F.coalesce("found", F.lit(False)).alias("found"),
        "observed_sec", "expected_ts", "mission", "status",
    )


def results_nested(tt: Timetable, final: DataFrame, days: DaySelection = None, realtime_only: bool = False) -> DataFrame:
    """Each stop event as one record of nested entity groups."""
    sched = scheduled_stops(tt, days)
    cal = tt.calendar.select("service_id", "start_date", "end_date")
    se = attach_observations(sched.join(cal, "service_id", "left"), final).withColumn(
        "_found", F.coalesce("found", F.lit(False))
    )
    if realtime_only:
        se = se.where("_found")
    realtime = F.when(
        F.col("_found"),
        F.struct(
            "expected_ts", "observed_sec",
            (F.col("observed_sec") - F.col("scheduled_sec")).cast("bigint").alias("delay"),
            "mission", "terminus", "status",
        ),
    )
    return se.select(
        "service_date",
        F.struct("trip_id", "stop_id", "stop_sequence", F.col("scheduled_sec").alias("departure_sec")).alias("stop_time"),
        F.struct("trip_id", "route_id", "service_id", "direction_id", F.col("trip_headsign").alias("headsign")).alias("trip"),
        F.struct("stop_id", "stop_name", "station_id").alias("stop"),
        F.struct("route_id", "line", "route_long_name").alias("route"),
        F.struct("service_id", "start_date", "end_date").alias("calendar"),
        realtime.alias("realtime"),
    )


ENTITY_PREFIX = {
    "stop_time": "StopTime",
    "trip": "Trip",
    "stop": "Stop",
    "route": "Route",
    "calendar": "Calendar",
    "realtime": "RealTime",
}

# Fields dropped when flattening because another group already carries them.
FLAT_SKIP = {
    "trip": {"trip_id"},
    "stop": {"stop_id"},
    "route": {"route_id"},
    "calendar": {"service_id"},
}


def flatten_results(nested: DataFrame) -> DataFrame:
    """Flatten entity structs to ``Entity_field`` columns; a null struct gives null fields."""
    cols = [F.col("service_date")]
    for group, prefix in ENTITY_PREFIX.items():
        fields = nested.schema[group].dataType.fieldNames()
        for f in fields:
            if f in FLAT_SKIP.get(group, set()):
                continue
            cols.append(F.col(f"{group}.{f}").alias(f"{prefix}_{f}"))
    return nested.select(*cols)


def stop_state(se: DataFrame, instant: int) -> DataFrame:
    """State of every stop event at ``instant`` (service seconds)."""
    return se.select(
        "service_date", "trip_id", "stop_sequence",
        (F.col("scheduled_sec") <= instant).alias("passed_schedule"),
        (F.col("observed_sec") <= instant).alias("passed_realtime"),
        "delay",
        (F.lit(instant) - F.col("scheduled_sec")).cast("int").alias("since_schedule"),
        (F.lit(instant) - F.col("observed_sec")).cast("int").alias("since_observed"),
    )


def previous_stop_delay(se: DataFrame, *more: str) -> DataFrame:
    """Delay and scheduled time of the stop at exactly sequence - 1 of the same trip-day; ``more`` columns are kept."""
    w = Window.partitionBy("service_date", "trip_id").orderBy("stop_sequence")
    prev_seq = F.lag("stop_sequence").over(w)
    prev_delay = F.lag("delay").over(w)
    prev_sched = F.lag("scheduled_sec").over(w)
    ok = (prev_seq == F.col("stop_sequence") - 1) & prev_delay.isNotNull()
    return se.select(
        "service_date", "trip_id", "stop_sequence", "delay",
        F.when(ok, prev_delay).alias("prev_delay"),
        F.when(ok, prev_sched).alias("prev_scheduled_sec"), *more,
    )


def propagate_passed(se: DataFrame, instant: int) -> DataFrame:
    """A stop counts as passed when it, or a later stop of the trip, was observed passed."""
    w = (
        Window.partitionBy("service_date", "trip_id")
        .orderBy("stop_sequence")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    observed_passed = F.coalesce(F.col("observed_sec") <= instant, F.lit(False))
    return se.select("service_date", "trip_id", "stop_sequence", observed_passed.alias("observed_passed")).withColumn(
        "passed", F.bool_or("observed_passed").over(w)
    )


def observation_bounds(se: DataFrame, instant: int) -> DataFrame:
    """Per trip-day: first/last observed sequence and last sequence passed by observation."""
    observed = F.col("observed_sec").isNotNull()
    return se.groupBy("service_date", "trip_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_stops"),
        F.min(F.when(observed, F.col("stop_sequence"))).alias("first_observed_seq"),
        F.max(F.when(observed, F.col("stop_sequence"))).alias("last_observed_seq"),
        F.max(F.when(F.col("observed_sec") <= instant, F.col("stop_sequence"))).alias("last_passed_seq"),
    )
