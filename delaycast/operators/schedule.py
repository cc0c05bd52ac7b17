"""Timetable queries over the merged timetable.

Days are selected with a *day selection*: ``None`` (every day the calendar
covers), an inclusive ``(start, end)`` pair of ISO dates, or a DataFrame with a
``service_date`` column (for example the days a departure log covers).  Every
operator handles many days at once; a single day is a range of one.
"""

from __future__ import annotations

from typing import Union

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.functions import servicetime as st
from delaycast.sources.gtfs import WEEKDAYS, Timetable

DaySelection = Union[None, tuple, DataFrame]


def restrict_days(df: DataFrame, days: DaySelection, col: str = "service_date") -> DataFrame:
    if days is None:
        return df
    if isinstance(days, DataFrame):
        return df.join(days.select(F.col("service_date").alias(col)).distinct(), col, "left_semi")
    lo, hi = days
    return df.where(F.col(col).between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def services_on_days(tt: Timetable, days: DaySelection = None, weekday_flags: bool = True) -> DataFrame:
    """(service_date, service_id) for every service running on a selected day.

    A service runs on d when d lies in its calendar range (and, with
    ``weekday_flags``, d's weekday flag is set) or it has an "added" exception
    on d; and it has no "removed" exception on d.  Exceptions of services
    without a calendar row are ignored.
    """
    cal = tt.calendar.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    lo, hi = F.col("start_date"), F.col("end_date")
    if isinstance(days, tuple):
        lo = F.greatest(lo, F.lit(days[0]).cast("date"))
        hi = F.least(hi, F.lit(days[1]).cast("date"))
    span = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    regular = cal.select("service_id", *WEEKDAYS, F.explode(span).alias("service_date"))
    if weekday_flags:
        flags = F.array(*[F.col(d) for d in WEEKDAYS])
        regular = regular.where(F.element_at(flags, F.weekday("service_date") + 1))
    regular = regular.select("service_date", "service_id")
    ex = tt.calendar_dates.where(F.col("date").isNotNull()).select(
        F.col("date").alias("service_date"), "service_id", "exception_type"
    )
    added = (
        ex.where(F.col("exception_type") == 1)
        .join(cal.select("service_id"), "service_id", "left_semi")
        .select("service_date", "service_id")
    )
    removed = ex.where(F.col("exception_type") == 2).select("service_date", "service_id")
    runs = regular.unionByName(added).distinct().join(removed, ["service_date", "service_id"], "left_anti")
    return restrict_days(runs, days)


def trip_bounds(tt: Timetable) -> DataFrame:
    """Per merged trip with stop times: first and last departure by numeric sequence, stop count."""
    return (
        tt.stop_times.groupBy("trip_id")
        .agg(
            F.min_by("departure_sec", "stop_sequence").alias("first_sec"),
            F.max_by("departure_sec", "stop_sequence").alias("last_sec"),
            F.count(F.lit(1)).cast("int").alias("n_stops"),
        )
    )


def trips_on_days(tt: Timetable, days: DaySelection = None, weekday_flags: bool = True) -> DataFrame:
    """Trips running on each selected day with first/last departure and stop count."""
    runs = services_on_days(tt, days, weekday_flags)
    trips = tt.trips.select("trip_id", "route_id", "service_id", "train_num")
    routes = tt.routes.select("route_id", "line")
    return (
        trips.join(runs, "service_id")
        .join(trip_bounds(tt), "trip_id")
        .join(routes, "route_id", "left")
        .select("service_date", "trip_id", "train_num", "line", "first_sec", "last_sec", "n_stops")
    )


def active_trips(trips_on: DataFrame, instant: int, mode: str = "both") -> DataFrame:
    """Trips under way at ``instant``: begun (first_sec <= T) and/or not arrived (last_sec >= T)."""
    if mode not in ("both", "begun", "not_arrived"):
        raise ValueError(f"unknown mode {mode!r}")
    cond = F.lit(True)
    if mode in ("both", "begun"):
        cond = cond & (F.col("first_sec") <= instant)
    if mode in ("both", "not_arrived"):
        cond = cond & (F.col("last_sec") >= instant)
    return trips_on.where(cond).select("service_date", "trip_id", "line", "first_sec", "last_sec")


def stoptimes_of_trips(tt: Timetable, trips: DataFrame) -> DataFrame:
    """All merged stop times of the given (service_date, trip_id) rows."""
    return trips.select("service_date", "trip_id").join(
        tt.stop_times.select("trip_id", "stop_sequence", "stop_id", "departure_sec"), "trip_id"
    ).select("service_date", "trip_id", "stop_sequence", "stop_id", "departure_sec")


def active_trip_counts(trips_on: DataFrame, step_sec: int = 1800, horizon_sec: int = 97200) -> DataFrame:
    """Trips under way per (day, grid instant, line) and network-wide (line null).

    Each trip is exploded only over the grid instants it is under way, so the
    work grows with trip duration rather than with the grid size.  Zero counts
    come from a grid of the day's lines, not from a join of all pairs.
    """
    end = ((horizon_sec - 1) // step_sec) * step_sec
    active = trips_on.select(
        "service_date", "line",
        F.explode(st.grid_points("first_sec", "last_sec", 0, end, step_sec)).alias("snapshot_sec"),
    )
    per_line = active.where(F.col("line").isNotNull()).groupBy("service_date", "snapshot_sec", "line").agg(
        F.count(F.lit(1)).alias("active_trips")
    )
    network = active.groupBy("service_date", "snapshot_sec").agg(
        F.count(F.lit(1)).alias("active_trips")
    ).withColumn("line", F.lit(None).cast("string"))
    counts = per_line.unionByName(network)
    lines = trips_on.where(F.col("line").isNotNull()).select("service_date", "line").distinct().unionByName(
        trips_on.select("service_date").distinct().withColumn("line", F.lit(None).cast("string"))
    )
    grid = lines.withColumn("snapshot_sec", F.explode(st.full_grid(0, end, step_sec)))
    g, c = grid.alias("g"), counts.alias("c")
    cond = (
        (F.col("g.service_date") == F.col("c.service_date"))
        & (F.col("g.snapshot_sec") == F.col("c.snapshot_sec"))
        & F.col("g.line").eqNullSafe(F.col("c.line"))
    )
    return g.join(c, cond, "left").select(
        "g.service_date", "g.snapshot_sec", "g.line",
        F.coalesce("c.active_trips", F.lit(0)).cast("bigint").alias("active_trips"),
    )


def stoptimes_filter(
    tt: Timetable,
    line: str | None = None,
    trip_ids: list[str] | None = None,
    stop_id: str | None = None,
    station: str | None = None,
    departure_lo: int | None = None,
    departure_hi: int | None = None,
) -> DataFrame:
    """Merged stop times of existing trips, filtered by optional criteria (all ANDed)."""
    df = tt.stop_times.join(tt.trips.select("trip_id", "route_id"), "trip_id").join(
        tt.routes.select("route_id", "line"), "route_id", "left"
    )
    if line is not None:
        df = df.where(F.col("line") == line)
    if trip_ids is not None:
        df = df.where(F.col("trip_id").isin(list(trip_ids)))
    if stop_id is not None:
        df = df.where(F.col("stop_id") == stop_id)
    if station is not None:
        s = station.strip()
        if len(s) == 8:
            s = s[:7]
        elif len(s) != 7:
            raise ValueError(f"station code must have 7 or 8 digits: {station!r}")
        df = df.where(st.station_of_stop("stop_id") == s)
    if departure_lo is not None:
        df = df.where(F.col("departure_sec") >= departure_lo)
    if departure_hi is not None:
        df = df.where(F.col("departure_sec") <= departure_hi)
    return df.select("trip_id", "stop_sequence", "stop_id", "departure_sec", "line")


def line_routes(tt: Timetable) -> DataFrame:
    """One route per line (smallest route_id) with its operating agency."""
    agency = tt.agency.select("agency_id", "agency_name")
    best = (
        tt.routes.join(agency.select("agency_id"), "agency_id", "left_semi")
        .groupBy("line")
        .agg(F.min(F.struct("route_id", "route_long_name", "agency_id")).alias("r"))
        .select("line", "r.route_id", "r.route_long_name", "r.agency_id")
    )
    return best.join(agency, "agency_id").select("line", "route_id", "route_long_name", "agency_id", "agency_name")


def line_stations(tt: Timetable) -> DataFrame:
    """Distinct stop points served by each line's trips."""
    served = (
        tt.stop_times.select("trip_id", "stop_id")
        .where(F.col("stop_id").startswith("StopPoint"))
        .join(tt.trips.select("trip_id", "route_id"), "trip_id")
        .join(tt.routes.select("route_id", "line"), "route_id")
        .select("line", "stop_id")
        .distinct()
    )
    return served.join(tt.stops.select("stop_id", "stop_name"), "stop_id").select(
        "line", "stop_id", "stop_name", st.station_of_stop("stop_id").alias("station_id")
    )


def trip_details(tt: Timetable) -> DataFrame:
    """Trips complete at every level: calendar, route and the route's agency."""
    return (
        tt.trips.join(tt.calendar.select("service_id", "start_date", "end_date"), "service_id")
        .join(tt.routes.select("route_id", "line", "agency_id"), "route_id")
        .join(tt.agency.select("agency_id"), "agency_id")
        .select(
            "trip_id", "train_num", "line", "route_id", "service_id", "direction_id",
            F.col("trip_headsign").alias("headsign"), "agency_id", "start_date", "end_date",
        )
    )


def stoptime_details(tt: Timetable) -> DataFrame:
    """Stop times complete at every level: stop, trip, calendar, route, agency."""
    trips = trip_details(tt).select("trip_id", "train_num", "line", "service_id", "direction_id", "agency_id")
    return (
        tt.stop_times.join(tt.stops.select("stop_id", "stop_name"), "stop_id")
        .join(trips, "trip_id")
        .select(
            "trip_id", "stop_sequence", "stop_id", "stop_name",
            st.station_of_stop("stop_id").alias("station_id"), "train_num",
            "arrival_sec", "departure_sec", "line", "service_id", "direction_id", "agency_id",
        )
    )


def schedule_limit(df: DataFrame, keys: list[str], limit: int | None) -> DataFrame:
    """First ``limit`` rows by primary key; 0, None or a non-integer means no limit."""
    if not isinstance(limit, int) or isinstance(limit, bool) or limit <= 0:
        return df
    return df.orderBy(*keys).limit(limit)
