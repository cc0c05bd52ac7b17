"""How trains and delays move through the network: matching, disruptions, knock-on delays, travel times."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.functions import servicetime as st
from delaycast.operators.schedule import services_on_days
from delaycast.sources.departures import DEPARTURE_KEY
from delaycast.sources.gtfs import Timetable

HALF_DAY = 12 * 3600


def known_delay(delay: str = "delay") -> Column:
    """The delay where it is plausible, else null."""
    return F.when(F.col(delay).between(-3000, 10000), F.col(delay))


def match_departures(tt: Timetable, final: DataFrame) -> DataFrame:
    """Each final departure with the nearest scheduled stop of its train at its station, or the reason why there is none.

    The stop lies less than 12 hours from the forecast, on whatever service day.
    For a given time of day only one service day can be that near, so it is computed
    and the timetable is never spread over days.  Reasons: ``station`` (the train runs
    that day, but not there), ``day`` (it runs on other days), ``number`` (unknown train).
    """
    running = services_on_days(tt)
    trips = tt.trips.where("train_num IS NOT NULL").select("train_num", "trip_id", "service_id")
    stops = tt.stop_times.select("trip_id", st.station_of_stop("stop_id").alias("station_id"), "stop_sequence", F.col("departure_sec").alias("scheduled_sec"))
    forecast = st.seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), "expected_ts")
    nearest_day = F.floor((forecast - F.col("scheduled_sec") + HALF_DAY) / 86400)
    away = forecast - F.col("scheduled_sec") - nearest_day * 86400
    candidates = (
        final.select(*DEPARTURE_KEY, "train_num", "expected_ts", F.col("service_date").alias("board_day"))
        .join(trips, "train_num", "left").join(stops, ["trip_id", "station_id"], "left")
        .withColumns({"away": F.abs(away), "stop_day": F.date_from_unix_date(nearest_day.cast("int"))})
        .join(running.select("service_id", F.col("service_date").alias("stop_day"), F.lit(True).alias("stops_there")), ["service_id", "stop_day"], "left")
        .join(running.select("service_id", F.col("service_date").alias("board_day"), F.lit(True).alias("runs_that_day")), ["service_id", "board_day"], "left")
    )
    near = F.when(F.col("stops_there") & (F.col("away") < HALF_DAY), F.struct("away", "trip_id", "stop_sequence", "stop_day", "scheduled_sec"))
    found = candidates.groupBy(*DEPARTURE_KEY).agg(
        F.max("expected_ts").alias("expected_ts"), F.min(near).alias("s"),
        F.bool_or("runs_that_day").alias("runs_that_day"), F.count("trip_id").alias("n_trips"),
    )
    scheduled = st.service_timestamp("s.stop_day", "s.scheduled_sec")
    reason = F.when(F.col("s").isNotNull(), F.lit(None)).when(F.col("runs_that_day"), "station").when(F.col("n_trips") > 0, "day").otherwise("number")
    return found.select(
        *DEPARTURE_KEY, "expected_ts", F.col("s.stop_day").alias("service_date"), "s.trip_id", "s.stop_sequence",
        scheduled.alias("scheduled_ts"), st.seconds_between(scheduled, "expected_ts").alias("delay"), reason.alias("reason"),
    )


def line_disruptions(se: DataFrame, threshold: int = 600, max_gap: int = 1200) -> DataFrame:
    """Periods in which a line's trains ran late, with no more than ``max_gap`` seconds between late stops.

    Late stops are first reduced to one row per line and second, so the only step
    that takes a line in order sees its distinct times and not its stops.
    """
    late = se.where(F.col("delay") >= threshold).select("line", "observed_ts", "service_date", "trip_id", "station_id", "delay")
    in_order = Window.partitionBy("line").orderBy("observed_ts")
    times = late.select("line", "observed_ts").distinct()
    gap = st.seconds_between(F.lag("observed_ts").over(in_order), "observed_ts")
    begins = F.when(gap.isNull() | (gap > max_gap), F.col("observed_ts"))
    periods = times.withColumn("begins", begins).select(
        F.col("line").alias("of_line"), F.col("observed_ts").alias("at"), F.max("begins").over(in_order).alias("begin_ts")
    )
    placed = late.join(periods, F.col("line").eqNullSafe(F.col("of_line")) & (F.col("observed_ts") == F.col("at")))
    # trips first, so that distinct trips are plain counts
    per_trip = placed.groupBy("line", "begin_ts", "service_date", "trip_id").agg(
        F.max("observed_ts").alias("end_ts"), F.count("*").alias("n"), F.max("delay").alias("delay"),
        F.collect_set(F.when(F.col("observed_ts") == F.col("begin_ts"), F.col("station_id"))).alias("first"),
    )
    return per_trip.groupBy("line", "begin_ts").agg(
        F.max("end_ts").alias("end_ts"), F.sum("n").alias("n_stops"), F.count("*").alias("n_trips"), F.max("delay").alias("max_delay"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.size("first") > 0, F.col("first")))))).alias("first_stations"),
    )


def section_blocking(se: DataFrame, max_headway: int = 1200) -> DataFrame:
    """Per section between two stations, how much more delay trains gain behind a train that gained some.

    A train is compared with the last other train that was due on the section up to
    ``max_headway`` seconds before it; the list of those is as short as the section is busy.
    """
    trip = Window.partitionBy("service_date", "trip_id").orderBy("stop_sequence")
    following = F.lead(F.struct("stop_sequence", "station_id", known_delay().alias("delay"))).over(trip)
    passages = se.withColumn("next", following).where(
        (F.col("next.stop_sequence") == F.col("stop_sequence") + 1) & F.col("scheduled_sec").isNotNull()
    ).select(
        "service_date", "trip_id", "stop_sequence", "scheduled_sec", F.col("station_id").alias("from_station"),
        F.col("next.station_id").alias("to_station"), (F.col("next.delay") - known_delay()).alias("gain"),
    )
    section = Window.partitionBy("service_date", "from_station", "to_station").orderBy("scheduled_sec").rangeBetween(-max_headway, -1)
    before = F.collect_list(F.struct((-F.col("scheduled_sec")).alias("at"), "trip_id", "stop_sequence", "gain")).over(section)
    ahead = F.array_min(F.filter("before", lambda p: p["trip_id"] != F.col("trip_id")))
    counted = passages.withColumn("before", before).withColumn("ahead", ahead["gain"]).where("gain IS NOT NULL AND ahead IS NOT NULL")
    behind_late = F.col("ahead") > 0
    return counted.groupBy("from_station", "to_station").agg(
        F.count("*").alias("n"), F.count_if(behind_late).alias("n_behind_late"),
        F.avg(F.when(behind_late, F.col("gain"))).alias("gain_behind_late"), F.avg(F.when(~behind_late, F.col("gain"))).alias("gain_behind_other"),
    ).withColumn("blocking", F.col("gain_behind_late") - F.col("gain_behind_other"))


def running_times(se: DataFrame) -> DataFrame:
    """When trains stop, by timetable (``planned``) and with their delays (``actual``): one row per stop and kind.

    A stop without a plausible delay takes the one before it, at first 0.  No train is
    at a stop before it was at the last one.
    """
    so_far = Window.partitionBy("service_date", "trip_id").orderBy("stop_sequence").rowsBetween(Window.unboundedPreceding, 0)
    late = F.coalesce(F.last(known_delay(), ignorenulls=True).over(so_far), F.lit(0)).cast("int")
    timed = se.where("scheduled_sec IS NOT NULL").withColumn("late", late).select(
        "trip_id", "stop_sequence", "station_id", F.max("scheduled_sec").over(so_far).alias("planned"),
        F.max(F.col("scheduled_sec") + F.col("late")).over(so_far).alias("actual"),
    )
    kinds = F.explode(F.create_map(F.lit("planned"), "planned", F.lit("actual"), "actual")).alias("kind", "sec")
    return timed.where("station_id IS NOT NULL").select("trip_id", "stop_sequence", "station_id", kinds)


def direct_rides(stops: DataFrame) -> DataFrame:
    """When to leave one station to be how early at another without a change: a row per kind and two stations.

    ``leaves`` and ``arrives`` both ascend, since a train is left out if another leaves
    no earlier and arrives no later.  So many trains a day make them no longer than
    the day has seconds.
    """
    later = stops.select("kind", "trip_id", F.col("stop_sequence").alias("later"), F.col("station_id").alias("to_station"), F.col("sec").alias("arrives"))
    rides = stops.join(later, ["kind", "trip_id"]).where("later > stop_sequence AND to_station <> station_id")
    route = ["kind", "station_id", "to_station"]
    fastest = rides.groupBy(*route, F.col("sec").alias("leaves")).agg(F.min("arrives").alias("arrives"))
    leaving_later = Window.partitionBy(*route).orderBy(F.desc("leaves")).rowsBetween(Window.unboundedPreceding, -1)
    useful = fastest.withColumn("others", F.min("arrives").over(leaving_later)).where("others IS NULL OR arrives < others")
    rides = useful.groupBy(*route).agg(F.array_sort(F.collect_list(F.struct("leaves", "arrives"))).alias("rides"))
    return rides.select(*route, "rides.leaves", "rides.arrives")


def make_ride_finder():
    """A function of ``leaves``, ``arrives`` and travellers' times at the station: when each arrives, null without a train."""

    @F.arrow_udf("array<int>")
    def arrivals(leaves: pa.Array, arrives: pa.Array, times: pa.Array) -> pa.Array:
        import numpy as np
        import pyarrow as pa

        no_train = np.int32(-2**31)
        found, offsets = [np.empty(0, "int32")], [0]
        for train, arrival, at in zip(leaves, arrives, times, strict=True):
            first = np.searchsorted(train.values.to_numpy(), at.values.to_numpy())
            found.append(np.append(arrival.values.to_numpy(), no_train)[first])
            offsets.append(offsets[-1] + len(first))
        secs = np.concatenate(found)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(secs, pa.int32(), mask=secs == no_train))

    return arrivals


def travel_times(se: DataFrame, instant: int) -> DataFrame:
    """How early one gets from every station to every other on one day, setting out at ``instant``, changes included.

    Each step takes the next useful train to every station from those reached earlier
    than known before, and ends when no arrival improves: after as many steps as the
    longest useful chain of trains.  Trains are compared once, before the steps, whose
    work depends on the stations alone.  Needs a checkpoint folder.
    """
    # few bytes make many rows here, so the number of tasks must not follow from bytes
    tasks = int(se.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stops = running_times(se).where(F.col("sec") >= instant).repartition(tasks, "kind", "trip_id").checkpoint()
    rides = direct_rides(stops).repartition(tasks, "kind", "station_id").checkpoint()
    next_arrivals = make_ride_finder()
    route = ["kind", "from_station", "to_station"]
    reached = stops.select("kind", F.col("station_id").alias("from_station"), F.col("station_id").alias("to_station"), F.lit(instant).alias("sec")).distinct()
    reached = reached.withColumn("earlier", F.lit(True)).checkpoint()
    while not reached.where("earlier").isEmpty():
        waiting = reached.where("earlier").groupBy("kind", F.col("to_station").alias("station_id")).agg(F.collect_list(F.struct("from_station", "sec")).alias("waiting"))
        caught = rides.join(waiting, ["kind", "station_id"]).select(
            "kind", "to_station", "waiting.from_station", next_arrivals("leaves", "arrives", F.col("waiting.sec")).alias("sec")
        )
        arrivals = caught.select("kind", "to_station", F.explode(F.arrays_zip("from_station", "sec")).alias("a")).select("kind", "a.from_station", "to_station", "a.sec")
        known = reached.select(*route, "sec", F.col("sec").alias("known")).unionByName(arrivals.where("sec IS NOT NULL"), allowMissingColumns=True)
        known = known.groupBy(*route).agg(F.min("sec").alias("sec"), F.min("known").alias("known"))
        reached = known.select(*route, "sec", (F.col("known").isNull() | (F.col("sec") < F.col("known"))).alias("earlier")).checkpoint()
    by_kind = lambda k: F.min(F.when(F.col("kind") == k, F.col("sec"))).cast("int").alias(f"{k}_sec")
    return reached.where("from_station <> to_station").groupBy("from_station", "to_station").agg(by_kind("planned"), by_kind("actual"))
