"""What a new feed changes for the trips of every coming day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.operators.schedule import services_on_days
from delaycast.sources.gtfs import Timetable

LAST_DAY = "9999-12-31"


def running_trips(tt: Timetable, from_day: str) -> DataFrame:
    """Trips running on each day from ``from_day`` on, with line and a digest of their stops and times."""
    calls = F.array_sort(F.collect_set(F.struct("stop_sequence", "stop_id", "departure_sec")))
    stops = tt.stop_times.groupBy("trip_id").agg(F.sha2(F.to_json(calls), 256).alias("calls"))
    trips = tt.trips.select("trip_id", "route_id", "service_id").join(stops, "trip_id", "left").join(tt.routes.select("route_id", "line"), "route_id", "left")
    return trips.join(services_on_days(tt, (from_day, LAST_DAY)), "service_id").select("service_date", "trip_id", "line", F.coalesce("calls", F.lit("")).alias("calls"))


def changes(old: Timetable, new: Timetable, from_day: str) -> DataFrame:
    """Per day and line: trips running before and after, and how many are new, gone or run otherwise.

    A trip counts for its line after the change if it still runs, else for the one before.
    """
    key = ["service_date", "trip_id"]
    a = running_trips(old, from_day).select(*key, F.struct("line", "calls").alias("a"))
    b = running_trips(new, from_day).select(*key, F.struct("line", "calls").alias("b"))
    before, after = F.col("a").isNotNull(), F.col("b").isNotNull()
    return a.join(b, key, "full").groupBy("service_date", F.coalesce("b", "a")["line"].alias("line")).agg(
        F.count_if(before).alias("trips_old"), F.count_if(after).alias("trips_new"), F.count_if(after & ~before).alias("n_added"),
        F.count_if(before & ~after).alias("n_removed"), F.count_if(before & after & (F.col("a.calls") != F.col("b.calls"))).alias("n_changed"),
    )
