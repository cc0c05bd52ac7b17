"""Reports over stop events: coverage, traffic, delay profiles and distributions.

Exact quantiles use Spark's ``percentile`` (linear interpolation, a value ->
count buffer that aggregates partially); the history-wide per-line
percentiles use ``percentile_approx``, a mergeable sketch whose error bound is
set by ``accuracy``.  Thresholds computed over a whole report (a quantile of
all stations' peaks, say) are scalar subqueries evaluated by Spark, never
values collected on the driver and never joins of all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.functions import servicetime as st


def realtime_coverage(se: DataFrame) -> DataFrame:
    """Scheduled vs observed stop events per day, by line, by station and overall."""
    base = se.select("service_date", "line", "station_id", F.col("observed_sec").isNotNull().alias("_o"))

    def level(name: str, value) -> DataFrame:
        return (
            base.groupBy("service_date", value.alias("value"))
            .agg(F.count(F.lit(1)).alias("n_scheduled"), F.count_if("_o").alias("n_observed"))
            .withColumn("level", F.lit(name))
        )

    out = (
        level("line", F.col("line"))
        .unionByName(level("station", F.col("station_id")))
        .unionByName(level("all", F.lit(None).cast("string")))
    )
    return out.select(
        "service_date", "level", "value", "n_scheduled", "n_observed",
        (F.col("n_observed") / F.col("n_scheduled")).alias("ratio"),
    )


def missing_observations(se: DataFrame, final: DataFrame) -> DataFrame:
    """Why stop events have no observation, counted per day and line.

    The first cause that holds counts: ``trip`` (no stop of the trip was
    observed that day), ``station`` (no departure of the station is known that
    day), ``before``, ``after`` or ``gap`` (where the stop lies among the trip's
    observed ones).  ``share`` is the part of all the line's stop events.
    """
    trip = Window.partitionBy("service_date", "trip_id")
    seen = F.when(F.col("observed_sec").isNotNull(), F.col("stop_sequence"))
    stations = final.select("service_date", "station_id").distinct().withColumn("_heard", F.lit(True))
    placed = se.select(
        "service_date", "line", "trip_id", "station_id", "stop_sequence", "observed_sec",
        F.min(seen).over(trip).alias("_first"), F.max(seen).over(trip).alias("_last"),
    ).join(stations, ["service_date", "station_id"], "left")
    cause = (
        F.when(F.col("observed_sec").isNotNull(), F.lit(None))
        .when(F.col("_first").isNull(), "trip").when(F.col("_heard").isNull(), "station")
        .when(F.col("stop_sequence") < F.col("_first"), "before").when(F.col("stop_sequence") > F.col("_last"), "after").otherwise("gap")
    )
    # trips first, so that distinct trips are plain counts
    per_trip = placed.groupBy("service_date", "line", cause.alias("cause"), "trip_id").agg(F.count(F.lit(1)).alias("n"))
    per_cause = per_trip.groupBy("service_date", "line", "cause").agg(F.sum("n").alias("n_missing"), F.count(F.lit(1)).alias("n_trips"))
    everything = F.sum("n_missing").over(Window.partitionBy("service_date", "line"))
    return per_cause.withColumn("share", F.col("n_missing") / everything).where("cause IS NOT NULL").select(
        "service_date", "line", "cause", "n_missing", "n_trips", "share"
    )


def station_hourly_stops(se: DataFrame) -> DataFrame:
    """Scheduled stops per station, service day and hour of scheduled time (24-27 kept)."""
    return (
        se.where(F.col("scheduled_sec").isNotNull())
        .groupBy("station_id", "service_date", F.floor(F.col("scheduled_sec") / 3600).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_stops"))
    )


def peak_stations(hourly: DataFrame, q: float = 0.8) -> DataFrame:
    """Stations whose busiest hour is strictly above the q-quantile of all stations' peaks."""
    peaks = hourly.groupBy("station_id").agg(F.max("n_stops").alias("peak_stops"))
    threshold = peaks.agg(F.percentile("peak_stops", q)).scalar()
    return peaks.where(F.col("peak_stops") > threshold).select("station_id", "peak_stops", threshold.alias("threshold"))


def observed_stops_histogram(se: DataFrame) -> DataFrame:
    """Distribution of observed stops per trip-day."""
    per = se.groupBy("service_date", "trip_id").agg(F.count("observed_sec").alias("observed_stops"))
    hist = per.groupBy("observed_stops").agg(F.count(F.lit(1)).alias("n_trip_days"))
    total = per.agg(F.count(F.lit(1))).scalar()
    return hist.select("observed_stops", "n_trip_days", (F.col("n_trip_days") / total).alias("share"))


def delay_profiles(se: DataFrame, at_sequence: int = 15) -> DataFrame:
    """Delay at each stop sequence of every trip-day that has a delay at ``at_sequence``."""
    keep = se.where((F.col("stop_sequence") == at_sequence) & F.col("delay").isNotNull()).select(
        "service_date", "trip_id"
    )
    rows = se.join(keep, ["service_date", "trip_id"], "left_semi").where(F.col("stop_sequence") >= 0)
    per = rows.groupBy("service_date", "trip_id").agg(
        F.max("stop_sequence").alias("_max"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("delay").isNotNull(), F.struct("stop_sequence", "delay")))
        ).alias("_m"),
    )
    return per.select(
        "service_date", "trip_id",
        F.transform(F.sequence(F.lit(0), F.col("_max")), lambda i: F.try_element_at(F.col("_m"), i)).alias("delays"),
    )


def exact_quantile(rows: DataFrame, value: str, q: float) -> Column:
    """The interpolated ``q``-quantile of a column without nulls, as a scalar; no task holds all values.

    ``rows`` carry in ``part`` the number of their range of values, ranges in ascending
    order.  Counts per range tell where each value stands among all.
    """
    counts = rows.groupBy("part", value).agg(F.count("*").alias("n"))
    parts = counts.groupBy("part").agg(F.sum("n").alias("n_part"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.sum("n_part").over(Window.partitionBy()).alias("total"), F.coalesce(F.sum("n_part").over(earlier(Window.orderBy("part"))), F.lit(0)).alias("before"))
    start = F.col("before") + F.coalesce(F.sum("n").over(earlier(Window.partitionBy("part").orderBy(value))), F.lit(0))
    position = q * (F.col("total") - 1)
    at = lambda rank: F.max(F.when(F.col("start") <= rank, F.col(value)))  # the last value that begins at or before the rank
    found = counts.join(parts, "part").withColumn("start", start).agg(
        at(F.floor(position)).alias("low"), at(F.ceil(position)).alias("high"), F.max(position - F.floor(position)).alias("share")
    )
    between = F.col("low") * (1 - F.col("share")) + F.col("high") * F.col("share")
    return found.select(F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(between)).scalar()


def most_delayed_trips(profiles: DataFrame, stat: str = "mean", q: float = 0.9) -> DataFrame:
    """Trip-days whose mean (or max) profile delay is strictly above the q-quantile of all.

    Needs a checkpoint folder.
    """
    nn = F.filter("delays", lambda x: x.isNotNull())
    if stat == "mean":
        value = F.aggregate(nn, F.lit(0.0), lambda a, x: a + x) / F.size(nn)
    elif stat == "max":
        value = F.array_max(nn).cast("double")
    else:
        raise ValueError("stat must be 'mean' or 'max'")
    vals = profiles.select("service_date", "trip_id", F.when(F.size(nn) > 0, value).alias("value")).where("value IS NOT NULL")
    # kept, since ranges drawn anew could lie elsewhere
    vals = vals.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
    threshold = exact_quantile(vals, "value", q)
    return vals.where(F.col("value") > threshold).select("service_date", "trip_id", "value", threshold.alias("threshold"))


def delay_by_hour_line(se: DataFrame) -> DataFrame:
    """Mean observed delay per scheduled hour and line."""
    return (
        se.where(F.col("delay").isNotNull())
        .groupBy(F.floor(F.col("scheduled_sec") / 3600).cast("int").alias("hour"), "line")
        .agg(F.avg("delay").alias("mean_delay"), F.count(F.lit(1)).alias("n"))
    )


def delay_by_hour_weekday(se: DataFrame) -> DataFrame:
    """Mean observed delay per scheduled hour and weekday (Monday = 0)."""
    return (
        se.where(F.col("delay").isNotNull())
        .groupBy(
            F.floor(F.col("scheduled_sec") / 3600).cast("int").alias("hour"),
            F.weekday("service_date").alias("weekday"),
        )
        .agg(F.avg("delay").alias("mean_delay"), F.count(F.lit(1)).alias("n"))
    )


def line_delay_percentiles(se: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th/90th/99th delay percentiles per line and service day, exact counts."""
    return (
        se.where(F.col("delay").isNotNull())
        .groupBy("service_date", "line")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("_p"),
        )
        .select(
            "service_date", "line", "n",
            F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"),
        )
    )


def station_name_uniqueness(stops: DataFrame) -> DataFrame:
    """Summary of how many distinct stop ids share each exact stop name."""
    k = stops.groupBy("stop_name").agg(F.count_distinct("stop_id").alias("k"))
    return k.agg(
        F.count(F.lit(1)).alias("n_names"),
        F.avg("k").alias("mean"),
        F.stddev_samp("k").alias("std"),
        F.min("k").alias("min"),
        F.percentile("k", 0.25).alias("q25"),
        F.percentile("k", 0.5).alias("q50"),
        F.percentile("k", 0.75).alias("q75"),
        F.max("k").alias("max"),
    )


def timetable_matrix(se: DataFrame, line: str | None = None) -> DataFrame:
    """Per trip: map stop_id -> scheduled epoch seconds (a stop served twice keeps the lower sequence)."""
    rows = se if line is None else se.where(F.col("line") == line)
    first = rows.groupBy("service_date", "trip_id", "stop_id").agg(
        F.min_by("scheduled_sec", "stop_sequence").alias("_s")
    )
    return first.groupBy("service_date", "trip_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct("stop_id", st.epoch_seconds("service_date", "_s").alias("t")))
        ).alias("times")
    ).select("trip_id", "times")


def trip_trajectories(se: DataFrame) -> DataFrame:
    """Each trip as begin, end, line and its stops sorted by scheduled time then stop id."""
    t = st.epoch_seconds("service_date", "scheduled_sec")
    return se.groupBy("service_date", "trip_id").agg(
        F.first("line", ignorenulls=True).alias("line"),
        F.min(t).alias("begin"),
        F.max(t).alias("end"),
        F.array_sort(F.collect_list(F.struct(t.alias("time"), F.col("stop_id")))).alias("_s"),
    ).select(
        F.col("trip_id").alias("trip"), "line", "begin", "end",
        F.transform("_s", lambda x: F.struct(x["stop_id"].alias("stop_id"), x["time"].alias("time"))).alias("stops"),
    )


def route_section(
    sched: DataFrame,
    template: DataFrame,
    min_stops: int = 5,
    passes_by_all: list[str] | None = None,
    passes_by_one: list[str] | None = None,
) -> DataFrame:
    """Trips serving enough of a template trip's ordered stops (or all/any of chosen stops).

    ``template`` holds the template's (stop_id, stop_sequence) rows; the
    section is small (one trip), so it is broadcast.
    """
    ordered = template.agg(F.array_sort(F.collect_list(F.struct("stop_sequence", "stop_id"))).alias("_s"))
    section = (
        ordered.select(F.posexplode("_s").alias("position", "_e"))
        .groupBy(F.col("_e.stop_id").alias("stop_id"))
        .agg(F.min("position").cast("int").alias("position"))
    )
    served = sched.select("trip_id", "stop_id").distinct()
    per = served.join(F.broadcast(section), "stop_id").groupBy("trip_id").agg(
        F.count(F.lit(1)).cast("int").alias("section_stops"),
        F.array_sort(F.collect_list("position")).alias("positions"),
    ).where(F.col("section_stops") >= min_stops)
    if passes_by_all or passes_by_one:
        chosen = list(dict.fromkeys((passes_by_all or []) + (passes_by_one or [])))
        hits = served.where(F.col("stop_id").isin(chosen)).groupBy("trip_id").agg(
            F.collect_set("stop_id").alias("_stops")
        )
        per = per.join(hits, "trip_id")
        if passes_by_all:
            per = per.where(F.size(F.array_except(F.array(*[F.lit(x) for x in passes_by_all]), F.col("_stops"))) == 0)
        if passes_by_one:
            per = per.where(F.arrays_overlap(F.col("_stops"), F.array(*[F.lit(x) for x in passes_by_one])))
    return per.select("trip_id", "section_stops", "positions")


def forecast_accuracy_by_lead(typed_writes: DataFrame, final: DataFrame, bucket_sec: int = 300) -> DataFrame:
    """How far each board forecast was from the train's final forecast, by forecast lead time.

    Every write of the log is compared with the final write of its key
    (station, train-day); ``lead`` is the write's forecast minus its request
    time, grouped in buckets of ``bucket_sec`` seconds.  The join is on the
    fine-grained departure key and the per-bucket aggregates are partial, so
    a hub station does not concentrate work.
    """
    fin = final.select("station_id", "day_train_num", F.col("expected_ts").alias("_final_ts"))
    w = typed_writes.where(F.col("expected_ts").isNotNull() & F.col("data_freshness").isNotNull()).join(
        fin, ["station_id", "day_train_num"]
    )
    err = st.seconds_between("expected_ts", "_final_ts")
    x = w.select(
        (F.floor(F.col("data_freshness") / bucket_sec) * bucket_sec).cast("bigint").alias("lead_bucket_sec"),
        err.alias("_err"),
    ).where(F.col("_err").isNotNull())
    return x.groupBy("lead_bucket_sec").agg(
        F.count(F.lit(1)).alias("n_writes"),
        F.avg("_err").alias("mean_error"),
        F.avg(F.abs("_err")).alias("mean_abs_error"),
        F.percentile(F.abs("_err"), 0.9).alias("p90_abs_error"),
    )


def delay_growth_by_line(se: DataFrame) -> DataFrame:
    """How delay builds up between consecutive stops, per line and hour of scheduled time.

    A pair is a stop and the same trip-day's stop at exactly the previous
    sequence, both with a delay; growth = delay - previous delay.
    """
    from delaycast.operators.events import previous_stop_delay

    pairs = previous_stop_delay(se).where(F.col("prev_delay").isNotNull() & F.col("delay").isNotNull())
    keyed = pairs.join(
        se.select("service_date", "trip_id", "stop_sequence", "line", "scheduled_sec"),
        ["service_date", "trip_id", "stop_sequence"],
    )
    growth = F.col("delay") - F.col("prev_delay")
    return keyed.groupBy("line", F.floor(F.col("scheduled_sec") / 3600).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(growth).alias("mean_growth"),
        F.avg((growth > 0).cast("double")).alias("share_growing"),
    )
