"""Network state at instants: trip status, anchors, trailing medians, feature rows.

An *instant* T is given in service seconds of the service day.  Everything here
works on a grid of instants ``begin, begin+step, ... <= end`` (a single instant
is a grid of one point) and on many days at once.

Scale notes.  A plain sweep multiplies stop events by the number of grid
points.  The feature builder instead explodes each trip only over the grid
points at which it is rolling, and each observation only over the grid points
whose trailing window contains it, so the work grows with trip durations and
window lengths, not with the grid.  All per-trip steps partition by
``(service_date, trip_id)``; the window keyed by the snapshot as well reuses
that partitioning without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.functions import servicetime as st

DEFAULT_WINDOW_SEC = 1200
FEATURES_DEFAULT = (
    "last_observed_delay",
    "station_median_delay",
    "sequence_diff",
    "scheduled_travel_sec",
    "rolling_trips",
    "business_day",
)
ALL_FEATURES = (
    "line", "direction_id", "mission",
    "last_observed_delay", "station_median_delay", "line_median_delay",
    "sequence_diff", "scheduled_travel_sec", "rolling_trips", "business_day",
)
FEATURE_MATRIX_COLUMNS = (
    "service_date", "snapshot_sec", "trip_id", "stop_id", "stop_sequence", "line", "direction_id",
    "mission", "last_observed_delay", "station_median_delay", "line_median_delay", "sequence_diff",
    "scheduled_travel_sec", "rolling_trips", "business_day", "label", "label_ev", "board_pred",
    "board_pred_ev", "naive_pred", "naive_abs_error", "naive_sq_error",
)


def _passed(c: str, instant) -> Column:
    """Passed at the instant; a missing time counts as not passed."""
    t = F.col(instant) if isinstance(instant, str) else F.lit(instant)
    return F.coalesce(F.col(c) <= t, F.lit(False))


def trip_status(se: DataFrame, instant: int) -> DataFrame:
    """Per trip-day: stop count, share passed by schedule, rolling flag."""
    t = se.groupBy("service_date", "trip_id", "line").agg(
        F.count(F.lit(1)).cast("int").alias("n_stops"),
        F.count_if(F.col("scheduled_sec") <= instant).alias("_p"),
    )
    return t.select(
        "service_date", "trip_id", "line", "n_stops",
        (F.col("_p") / F.col("n_stops")).alias("status"),
        ((F.col("_p") > 0) & (F.col("_p") < F.col("n_stops"))).alias("rolling"),
    )


def last_observed_stop(se: DataFrame, instant: int) -> DataFrame:
    """Anchor of each rolling trip: highest sequence passed by observation."""
    obs_passed = F.col("observed_sec") <= instant
    t = se.groupBy("service_date", "trip_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("scheduled_sec") <= instant).alias("_p"),
        F.max(F.when(obs_passed, F.struct("stop_sequence", "delay", "scheduled_sec"))).alias("_a"),
    )
    return t.where((F.col("_p") > 0) & (F.col("_p") < F.col("_n")) & F.col("_a").isNotNull()).select(
        "service_date", "trip_id",
        F.col("_a.stop_sequence").alias("anchor_sequence"),
        F.col("_a.delay").alias("anchor_delay"),
        F.col("_a.scheduled_sec").alias("anchor_scheduled_sec"),
    )


def rolling_snapshots(se: DataFrame, begin: int, end: int, step: int) -> DataFrame:
    """(service_date, trip_id, line, snapshot_sec, n_stops) for each grid instant a trip is rolling.

    Rolling means some but not all stops passed by schedule; for integer
    instants that is ``first <= T <= last - 1`` (or up to ``end`` when a stop has
    no scheduled time and can never pass).
    """
    trips = se.groupBy("service_date", "trip_id", "line").agg(
        F.count(F.lit(1)).alias("n_stops"),
        F.min("scheduled_sec").alias("_lo"),
        F.max("scheduled_sec").alias("_hi"),
        F.bool_or(F.col("scheduled_sec").isNull()).alias("_open"),
    )
    upper = F.when(F.col("_open"), F.lit(end)).otherwise(F.col("_hi") - 1)
    return trips.select(
        "service_date", "trip_id", "line", "n_stops",
        F.explode(st.grid_points("_lo", upper, begin, end, step)).alias("snapshot_sec"),
    )


def rolling_on_line(rolling: DataFrame) -> DataFrame:
    """Per (day, instant, line): stop rows and trips of rolling trips."""
    return rolling.groupBy("service_date", "snapshot_sec", "line").agg(
        F.sum("n_stops").cast("bigint").alias("stop_rows"),
        F.count(F.lit(1)).alias("trips"),
    )


def trailing_observations(se: DataFrame, begin: int, end: int, step: int, window_sec: int = DEFAULT_WINDOW_SEC) -> DataFrame:
    """Each observed stop event repeated for the grid instants T with 0 <= T - observed < window."""
    return se.where(F.col("observed_sec").isNotNull()).select(
        "service_date", "line", "stop_id", "delay",
        F.explode(
            st.grid_points("observed_sec", F.col("observed_sec") + (window_sec - 1), begin, end, step)
        ).alias("snapshot_sec"),
    )


def trailing_medians(trail: DataFrame, by_stop: bool) -> DataFrame:
    """Exact interpolated median delay per (day, instant, line[, stop]) of the trailing window.

    Spark's percentile aggregate keeps a value -> count map, so partial
    aggregation bounds the shuffle by distinct delay values, not by rows.
    """
    keys = ["service_date", "snapshot_sec", "line"] + (["stop_id"] if by_stop else [])
    return trail.groupBy(*keys).agg(
        F.median("delay").alias("median_delay"),
        F.count(F.lit(1)).alias("n"),
    )


def feature_rows(
    se: DataFrame,
    begin: int,
    end: int,
    step: int,
    as_of: str | None = None,
    window_sec: int = DEFAULT_WINDOW_SEC,
    rolling_count: str = "rows",
    all_features_required: bool = True,
    labeled_only: bool = True,
) -> DataFrame:
    """Labelled feature matrix at every grid instant of every day in ``se``.

    Rows are stops of anchored rolling trips passed neither by schedule nor by
    observation (a missing time counts as not passed).  ``as_of`` is the
    instant labels are known at; by default the service day plus two days.
    """
    rolling = rolling_snapshots(se, begin, end, step)
    trail = trailing_observations(se, begin, end, step, window_sec)
    stops = se.join(rolling.select("service_date", "trip_id", "snapshot_sec"), ["service_date", "trip_id"])
    known_at = F.date_add("service_date", 2).cast("timestamp_ntz") if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    return upcoming_stops(stops, rolling, trail, known_at, rolling_count, all_features_required, labeled_only)


def upcoming_stops(
    stops: DataFrame,
    rolling: DataFrame,
    trail: DataFrame,
    known_at: Column,
    rolling_count: str = "rows",
    all_features_required: bool = True,
    labeled_only: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Feature rows from the stops of rolling trips at each instant.

    ``stops`` holds one row per stop event and instant, with its observation as
    seen at that instant; ``rolling`` the rolling trips and ``trail`` the recent
    observations per instant.  Observations up to ``known_at`` are labels, later
    ones board forecasts.  ``keep`` names more columns of ``stops`` to return.
    """
    if rolling_count not in ("rows", "trips"):
        raise ValueError("rolling_count must be 'rows' or 'trips'")
    per_line = rolling_on_line(rolling).select(
        "service_date", "snapshot_sec", "line",
        F.col("stop_rows" if rolling_count == "rows" else "trips").alias("rolling_trips"),
    )
    line_med = trailing_medians(trail, by_stop=False).select(
        "service_date", "snapshot_sec", "line", F.col("median_delay").alias("line_median_delay")
    )
    stop_med = trailing_medians(trail, by_stop=True).select(
        "service_date", "snapshot_sec", "line", "stop_id", F.col("median_delay").alias("station_median_delay")
    )

    trip_t = Window.partitionBy("service_date", "trip_id", "snapshot_sec")
    anchor = F.max(
        F.when(F.col("observed_sec") <= F.col("snapshot_sec"), F.struct("stop_sequence", "delay", "scheduled_sec"))
    ).over(trip_t)
    cand = stops.withColumn("_a", anchor).where(
        F.col("_a").isNotNull()
        & ~_passed("scheduled_sec", "snapshot_sec")
        & ~_passed("observed_sec", "snapshot_sec")
    )
    how = "inner" if all_features_required else "left"
    rows = (
        cand.join(per_line, ["service_date", "snapshot_sec", "line"], how)
        .join(line_med, ["service_date", "snapshot_sec", "line"], how)
        .join(stop_med, ["service_date", "snapshot_sec", "line", "stop_id"], how)
    )
    anchor_delay = F.col("_a.delay")
    label = F.when(F.col("observed_ts") <= known_at, F.col("delay"))
    board = F.when(F.col("observed_ts") > known_at, F.col("delay"))
    label_ev = label - anchor_delay
    out = rows.select(
        "service_date", F.col("snapshot_sec").cast("int").alias("snapshot_sec"), "trip_id", "stop_id",
        "stop_sequence", "line", "direction_id", "mission",
        anchor_delay.alias("last_observed_delay"),
        "station_median_delay", "line_median_delay",
        (F.col("stop_sequence") - F.col("_a.stop_sequence")).cast("int").alias("sequence_diff"),
        (F.col("scheduled_sec") - F.col("_a.scheduled_sec")).cast("int").alias("scheduled_travel_sec"),
        F.col("rolling_trips").cast("bigint").alias("rolling_trips"),
        "business_day",
        label.alias("label"),
        label_ev.alias("label_ev"),
        board.alias("board_pred"),
        (board - anchor_delay).alias("board_pred_ev"),
        anchor_delay.alias("naive_pred"),
        F.abs(label_ev).alias("naive_abs_error"),
        (label_ev * label_ev).alias("naive_sq_error"), *keep,
    )
    if all_features_required:
        out = out.na.drop(subset=list(ALL_FEATURES))
    if labeled_only:
        out = out.where(F.col("label").isNotNull())
    return out


def snapshot_sweep(se: DataFrame, begin: int = 0, end: int = 86340, step: int = 1800) -> DataFrame:
    """Every stop event at every grid instant (idle trips included) with its state."""
    x = se.select(
        "service_date", "trip_id", "stop_sequence", "scheduled_sec", "observed_sec", "delay",
        F.explode(st.full_grid(begin, end, step)).alias("snapshot_sec"),
    )
    age = (F.col("snapshot_sec") - F.col("observed_sec")).cast("int")
    return x.select(
        "service_date", "snapshot_sec", "trip_id", "stop_sequence",
        (F.col("scheduled_sec") <= F.col("snapshot_sec")).alias("passed_schedule"),
        (F.col("observed_sec") <= F.col("snapshot_sec")).alias("passed_realtime"),
        age.alias("age"),
        F.when(age >= 0, F.col("delay")).alias("observed_delay"),
        F.when(age < 0, F.col("delay")).alias("expected_delay"),
    )


def _stop_counts(prefix: str, instant: int, cond: Column | None = None) -> list[Column]:
    def c(x: Column) -> Column:
        return x if cond is None else (x & cond)

    sched, obs = F.col("scheduled_sec"), F.col("observed_sec")
    return [
        F.count_if(c(F.lit(True))).alias(f"{prefix}stops"),
        F.count_if(c(sched <= instant)).alias(f"{prefix}passed_schedule"),
        F.count_if(c(sched > instant)).alias(f"{prefix}not_passed_schedule"),
        F.count_if(c(obs <= instant)).alias(f"{prefix}passed_observed"),
        F.count_if(c(obs > instant)).alias(f"{prefix}not_passed_observed"),
    ]


def day_summary(se: DataFrame, instant: int = 86400) -> DataFrame:
    """Per service day: trips, stop events, and stops passed or not by schedule and observation."""
    per_trip = se.groupBy("service_date", "trip_id").agg(*_stop_counts("", instant))
    return per_trip.groupBy("service_date").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("stops").alias("n_stops"),
        *[F.sum(c).alias(c) for c in ("passed_schedule", "not_passed_schedule", "passed_observed", "not_passed_observed")],
    )


def snapshot_summary(se: DataFrame, instant: int, as_of: str | None = None) -> DataFrame:
    """Fifteen counts at one instant per service day (trips, rolling, anchored, stop states, predictable)."""
    as_of_ts = (
        F.date_add("service_date", 2).cast("timestamp_ntz") if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    )
    not_sched = ~_passed("scheduled_sec", instant)
    labelled = not_sched & (F.col("observed_sec") > instant) & (F.col("observed_ts") <= as_of_ts)
    per_trip = se.groupBy("service_date", "trip_id").agg(
        *_stop_counts("", instant),
        F.count_if(not_sched).alias("_pred"),
        F.count_if(labelled).alias("_lab"),
    ).withColumns({
        "_rolling": (F.col("passed_schedule") > 0) & (F.col("passed_schedule") < F.col("stops")),
        "_anchored": F.col("passed_observed") > 0,
    })
    r = F.col("_rolling")
    ra = r & F.col("_anchored")

    def s(c: str, cond: Column | None = None) -> Column:
        v = F.col(c) if cond is None else F.when(cond, F.col(c)).otherwise(0)
        return F.sum(v).cast("bigint")

    return per_trip.groupBy("service_date").agg(
        F.lit(instant).cast("int").alias("snapshot_sec"),
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(r).alias("n_rolling"),
        F.count_if(ra).alias("n_rolling_anchored"),
        *[s(c).alias(f"all_{c}") for c in ("stops", "passed_schedule", "not_passed_schedule", "passed_observed", "not_passed_observed")],
        *[s(c, r).alias(f"rolling_{c}") for c in ("stops", "passed_schedule", "not_passed_schedule", "passed_observed", "not_passed_observed")],
        s("_pred", ra).alias("n_predictable"),
        s("_lab", ra).alias("n_predictable_labelled"),
    )


# Column sets of a feature matrix: level 2 = keys, features, labels, baselines
# and errors; level 1 adds display columns; level 0 keeps every column.
KEY_COLUMNS = ("service_date", "snapshot_sec", "trip_id", "stop_sequence")
LABEL_COLUMNS = ("label", "label_ev")
BASELINE_COLUMNS = ("board_pred", "board_pred_ev", "naive_pred")
ERROR_COLUMNS = ("naive_abs_error", "naive_sq_error")
DISPLAY_COLUMNS = ("stop_id",)


def matrix_columns(fm: DataFrame, level: int = 2) -> DataFrame:
    """Select a feature matrix's column set by level (each column once)."""
    if level == 0:
        return fm
    if level not in (1, 2):
        raise ValueError("level must be 0, 1 or 2")
    cols = list(KEY_COLUMNS) + (list(DISPLAY_COLUMNS) if level == 1 else [])
    cols += [c for c in ALL_FEATURES if c not in cols] + list(LABEL_COLUMNS + BASELINE_COLUMNS + ERROR_COLUMNS)
    return fm.select(*[c for c in cols if c in fm.columns])


def split_sets(fm: DataFrame) -> dict[str, DataFrame]:
    """Features, real labels, baseline predictions and baseline errors, each keyed by the row key."""
    keys = list(KEY_COLUMNS)
    return {
        "X": fm.select(*keys, *[c for c in ALL_FEATURES if c in fm.columns]),
        "y_real": fm.select(*keys, *LABEL_COLUMNS),
        "y_pred": fm.select(*keys, *BASELINE_COLUMNS),
        "y_score": fm.select(*keys, *ERROR_COLUMNS),
    }


def append_matrices(*frames: DataFrame) -> DataFrame:
    """Bag union of snapshot or day matrices, by column name (missing columns become null)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
