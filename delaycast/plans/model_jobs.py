"""Training-set, model and prediction jobs.

The training set is the feature matrix of every day of a range at snapshots
every ``tempo`` minutes.  It is built in one plan for the whole range and
stored partitioned by ``(tempo, service_date)`` with dynamic partition
overwrite, so rebuilding a range replaces its days and keeps the others.  The
day matrix is stored first and read back, which cuts the lineage before the
snapshot explode and makes each stage restartable from storage.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.functions import servicetime as st
from delaycast.operators import delay_chain, live, models, snapshots
from delaycast.operators.schedule import restrict_days
from delaycast.plans.ingest_jobs import initialise_departures
from delaycast.plans.inputs import DEFAULT_INSTANT, Inputs
from delaycast.plans.snapshot_jobs import feature_rows_sql
from delaycast.plans.sql_common import ALL_STOP_EVENTS
from delaycast.session import ensure_checkpoint_dir, scratch_path
from delaycast.sources import gtfs, store
from delaycast.sources.tables import read_table
from delaycast.sources.timetable_store import store_timetable

T = DEFAULT_INSTANT
DEFAULT_FEATURES = list(snapshots.FEATURES_DEFAULT)


def build_training_set(se: DataFrame, tempo: int = 30, as_of: str | None = None) -> DataFrame:
    """Feature rows of every day in ``se`` at T = 0, tempo, 2*tempo, ... <= 23:59."""
    step = tempo * 60
    end = (86340 // step) * step
    return snapshots.feature_rows(se, 0, end, step, as_of=as_of).withColumn("tempo", F.lit(tempo).cast("int"))


def training_set_build(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                       tempo: int = 30, as_of: str | None = None, out_path: str | None = None,
                       departures_path: str | None = None) -> DataFrame:
    """Build and store the labelled feature matrix for every day of a range at every ``tempo`` minutes.

    ``departures_path`` names a kept departures table to observe trains in, instead of the write log.
    """
    inp = Inputs(spark, root, departures_path)
    base = out_path or scratch_path(spark, "training_set")
    day_path = os.path.join(base, "day_matrix")
    fm_path = os.path.join(base, "feature_matrix")
    days = inp.days(start, end)
    stored = store.replace_days(inp.stop_events(days), day_path, lambda t: restrict_days(t, days), "trip_id")
    store.replace_days(
        build_training_set(stored, tempo, as_of), fm_path,
        lambda t: restrict_days(t.where(F.col("tempo") == tempo), days), "trip_id", ("tempo", "service_date"),
    )
    return restrict_days(read_training_set(spark, fm_path, tempo), days)


# Stored training rows: the feature matrix columns plus the snapshot step.
TRAINING_SET_SCHEMA = (
    "service_date date, snapshot_sec int, trip_id string, stop_id string, stop_sequence int, line string, "
    "direction_id int, mission string, last_observed_delay bigint, station_median_delay double, "
    "line_median_delay double, sequence_diff int, scheduled_travel_sec int, rolling_trips bigint, "
    "business_day boolean, label bigint, label_ev bigint, board_pred bigint, board_pred_ev bigint, "
    "naive_pred bigint, naive_abs_error bigint, naive_sq_error bigint, tempo int"
)


def read_training_set(spark: SparkSession, path: str, tempo: int = 30, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Stored training rows of one tempo and an inclusive day range (absent days are ignored)."""
    df = spark.read.schema(TRAINING_SET_SCHEMA).parquet(path).where((F.col("tempo") == tempo) & F.col("trip_id").isNotNull())
    if start is not None:
        df = df.where(F.col("service_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("service_date") <= F.lit(end).cast("date"))
    return df.select(
        F.col("service_date").cast("date"), *[c for c in snapshots.FEATURE_MATRIX_COLUMNS if c != "service_date"],
        F.col("tempo").cast("int"),
    )


TRAINING_SET_BUILD_SQL = ALL_STOP_EVENTS + "," + feature_rows_sql(
    "SELECT unnest(generate_series(0, 86340, 1800)) AS g"
) + """
SELECT *, 30 AS tempo FROM fm
"""


def _training_rows(spark: SparkSession, root: str, start: str | None, end: str | None, tempo: int = 30,
                   as_of: str | None = None, training_set: str | None = None) -> DataFrame:
    """Rows of a stored training set (the ``out_path`` of ``training_set_build``), or else of one built now."""
    if training_set is not None:
        return read_training_set(spark, os.path.join(training_set, "feature_matrix"), tempo, start, end)
    return training_set_build(spark, root, start, end, tempo, as_of)


def _predictors(inp: Inputs, registry_path: str | None) -> DataFrame:
    """The models that training jobs registered, or else those of the data folder."""
    return inp.table("predictors") if registry_path is None else inp.spark.read.parquet(registry_path)


def latest_model(spark: SparkSession, root: str, library_version: str | None = None) -> DataFrame:
    """The newest stored delay model of each line, optionally of one library version."""
    preds = Inputs(spark, root).table("predictors")
    return models.latest_models(preds, library_version).select(
        "line", "model_id", "created_ts", "features", "coefficients", "intercept", "library_version"
    )


_LATEST_CTE = """
latest AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY created_ts DESC, model_id DESC) AS _rn FROM predictors)
  WHERE _rn = 1)
"""

LATEST_MODEL_SQL = "WITH " + _LATEST_CTE + """
SELECT line, model_id, created_ts, features, coefficients, intercept, library_version FROM latest
"""


def predict_delay(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                  instant: int = DEFAULT_INSTANT, as_of: str | None = None, registry_path: str | None = None) -> DataFrame:
    """Feature-matrix rows scored with the latest stored model of each row's line."""
    inp = Inputs(spark, root)
    rows = snapshots.feature_rows(inp.stop_events(inp.days(start, end), reused=True), instant, instant, 1, as_of=as_of)
    scored = models.apply_latest_model(rows, _predictors(inp, registry_path))
    return scored.select("service_date", "snapshot_sec", "trip_id", "stop_sequence", "line", "model_id", "predicted_delay")


_SQL_FEATURE_VALUES = {
    "last_observed_delay": "CAST(r.last_observed_delay AS DOUBLE)",
    "station_median_delay": "r.station_median_delay",
    "line_median_delay": "r.line_median_delay",
    "sequence_diff": "CAST(r.sequence_diff AS DOUBLE)",
    "scheduled_travel_sec": "CAST(r.scheduled_travel_sec AS DOUBLE)",
    "rolling_trips": "CAST(r.rolling_trips AS DOUBLE)",
    "business_day": "CASE WHEN r.business_day THEN 1.0 WHEN NOT r.business_day THEN 0.0 END",
    "direction_id": "CAST(r.direction_id AS DOUBLE)",
}


def _predict_sql(rows: str, available: tuple[str, ...] = tuple(_SQL_FEATURE_VALUES)) -> str:
    def value(x: str) -> str:
        arms = " ".join(f"WHEN '{f}' THEN {_SQL_FEATURE_VALUES[f]}" for f in available)
        return f"CASE {x} {arms} END"

    terms = (
        "list_transform(range(1, greatest(len(l.features), len(l.coefficients)) + 1), "
        f"lambda i: l.coefficients[i] * ({value('l.features[i]')}))"
    )
    return f"""
scored AS (
  SELECT r.*, l.model_id, l.delay_threshold,
         CASE WHEN l.model_id IS NOT NULL AND len(list_filter({terms}, lambda t: t IS NULL)) = 0
              THEN l.intercept + coalesce(list_sum({terms}), 0) END AS predicted_delay
  FROM {rows} r LEFT JOIN latest l ON l.line = r.line)
"""


PREDICT_DELAY_SQL = ALL_STOP_EVENTS + "," + feature_rows_sql(f"SELECT {T} AS g") + "," + _LATEST_CTE + "," + _predict_sql("fm") + """
SELECT service_date, snapshot_sec, trip_id, stop_sequence, line, model_id, predicted_delay FROM scored
"""


def linear_fit(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
               features: list[str] | None = None, tempo: int = 30,
               as_of: str | None = None, training_set: str | None = None) -> DataFrame:
    """Per line, least squares of label on the features over all kept training rows (no split)."""
    rows = models.training_filter(_training_rows(spark, root, start, end, tempo, as_of, training_set))
    return models.linear_fit(rows, list(features or DEFAULT_FEATURES))


def polynomial_fit(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                   features: list[str] | None = None, tempo: int = 30,
                   as_of: str | None = None, training_set: str | None = None) -> DataFrame:
    """Per line, least squares on standardised features and all degree-two products; reports the error."""
    rows = models.training_filter(_training_rows(spark, root, start, end, tempo, as_of, training_set))
    return models.polynomial_fit(rows, list(features or DEFAULT_FEATURES))


def threshold_fit_rows(rows: DataFrame, features: list[str], delay_threshold: int | None = None,
                       last_delay_threshold: int | None = None) -> DataFrame:
    """Linear fit on rows whose label, or last observed delay, reaches a threshold; on all rows without one."""
    if delay_threshold is not None and last_delay_threshold is not None:
        raise ValueError("give only one of delay_threshold and last_delay_threshold")
    on, threshold = None, None
    if delay_threshold is not None:
        on, threshold, rows = "label", delay_threshold, rows.where(F.col("label") >= delay_threshold)
    elif last_delay_threshold is not None:
        on, threshold, rows = "last_delay", last_delay_threshold, rows.where(F.col("last_observed_delay") >= last_delay_threshold)
    return models.linear_fit(rows, features).select(
        "line", F.lit(on).cast("string").alias("threshold_on"), F.lit(threshold).cast("bigint").alias("threshold"),
        "n_rows", "coefficients", "intercept", "mse",
    )


def threshold_fit(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                  delay_threshold: int | None = None, last_delay_threshold: int | None = None,
                  features: list[str] | None = None, tempo: int = 30, as_of: str | None = None,
                  training_set: str | None = None) -> DataFrame:
    """Per-line linear models fitted only on rows whose label, or whose last observed delay, reaches a threshold."""
    rows = models.training_filter(_training_rows(spark, root, start, end, tempo, as_of, training_set))
    return threshold_fit_rows(rows, list(features or DEFAULT_FEATURES), delay_threshold, last_delay_threshold)


def train_test_split(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                     seed: int = 42, split_by: str = "row", tempo: int = 30,
                     as_of: str | None = None, training_set: str | None = None) -> DataFrame:
    """Each training-set row's side ('train' 70% or 'test' 30%), by row or by trip."""
    rows = _training_rows(spark, root, start, end, tempo, as_of, training_set)
    return models.assign_sides(rows, seed, split_by).select(
        "service_date", "snapshot_sec", "trip_id", "stop_sequence", "side"
    )


def model_training(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                   lines: list[str] | None = None, features: list[str] | None = None, seed: int = 42,
                   registry_path: str | None = None, models_path: str | None = None,
                   run_ts: str | None = None, library_version: str = "spark-ols-1") -> DataFrame:
    """Train one least-squares model per line, score it against the naive forecast, register it.

    Each run stores its models under ``models_path/run=<run>/line=<line>``, and a registry
    row (run time, line, range, features, coefficients, steps, scores) is
    appended to ``registry_path``.  A line whose kept rows all fall on the test
    side gets a result row without a model.  Write failures raise.
    """
    feats = list(features or DEFAULT_FEATURES)
    rows = models.training_filter(_training_rows(spark, root, start, end), lines)
    sides = models.assign_sides(rows, seed, "row")
    train = sides.where(F.col("side") == "train")
    fit = models.linear_fit(train, feats)
    n_rows = rows.groupBy("line").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("service_date").alias("first_day"), F.max("service_date").alias("last_day")
    )
    n_train = train.groupBy("line").agg(F.count(F.lit(1)).alias("n_train"))
    test = sides.where(F.col("side") == "test")
    with_model = test.join(
        F.broadcast(fit.select("line", "coefficients", "intercept").withColumn(
            "features", F.array(*[F.lit(f) for f in feats])
        )),
        "line",
    ).withColumn("_pred", models.predict_column(feats))
    scores = with_model.groupBy("line").agg(
        F.avg(F.abs(F.col("label") - F.col("_pred"))).alias("mae"),
        F.avg(F.abs(F.col("label") - F.col("naive_pred"))).alias("naive_mae"),
    )
    created = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ", timespec="seconds")
    result = (
        n_rows.join(fit.drop("n_rows"), "line", "left").join(n_train, "line", "left").join(scores, "line", "left")
        .select(
            "line", "n_rows", F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
            "coefficients", "intercept", "mae", "naive_mae", "first_day", "last_day",
        )
    )
    result = result.withColumns({
        "features": F.array(*[F.lit(f) for f in feats]), "steps": F.array(F.lit("regressor")), "delay_threshold": F.lit(None).cast("int"),
    })
    result = register_models(spark, result, created, library_version, registry_path, models_path)
    return result.select("line", "n_rows", "n_train", "coefficients", "intercept", "mae", "naive_mae")


def register_models(spark: SparkSession, result: DataFrame, created: str, library_version: str,
                    registry_path: str | None = None, models_path: str | None = None) -> DataFrame:
    """Save each line's model in a folder of this run, append a registry row for it, and return ``result`` as stored.

    Rows without coefficients, or not ``chosen`` where that column exists, are results but no models.
    """
    run = uuid.uuid4().hex[:12]
    run_path = scratch_path(spark, "model_run")
    result.write.parquet(run_path)
    result = spark.read.schema(result.schema).parquet(run_path)
    reg = registry_path or scratch_path(spark, "model_registry")
    mdl = models_path or scratch_path(spark, "models")
    fitted = result.where(F.col("coefficients").isNotNull() & (F.col("chosen") if "chosen" in result.columns else F.lit(True))).select(
        F.abs(F.xxhash64(F.lit(created), "line")).alias("model_id"),
        F.lit(created).cast("timestamp_ntz").alias("created_ts"),
        "line",
        F.col("first_day").cast("string").alias("training_start"),
        F.col("last_day").cast("string").alias("training_end"),
        "features", "coefficients", "intercept", "steps",
        F.lit(library_version).alias("library_version"),
        "delay_threshold",
        F.concat(F.lit(f"{mdl.rstrip('/')}/run={run}/line="), F.col("line")).alias("model_path"),
        F.to_json(F.struct("mae", "naive_mae")).alias("scores"),
        "n_rows", "n_train", "mae", "naive_mae",
    )
    fitted.select("line", "model_id", "features", "coefficients", "intercept").write.partitionBy("line").parquet(
        os.path.join(mdl, f"run={run}")
    )
    fitted.write.mode("append").parquet(reg)
    return result


def model_selection(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                    threshold: int = 600, features: list[str] | None = None, seed: int = 42, tempo: int = 30,
                    as_of: str | None = None, training_set: str | None = None, registry_path: str | None = None,
                    models_path: str | None = None, run_ts: str | None = None) -> DataFrame:
    """Fit plain, polynomial and threshold models per line, compare them on unseen rows and register the best."""
    ensure_checkpoint_dir(spark)
    rows = models.training_filter(_training_rows(spark, root, start, end, tempo, as_of, training_set))
    compared = models.compare_candidates(rows, list(features or DEFAULT_FEATURES), threshold, seed)
    has_threshold = F.col("candidate").endswith("threshold")
    compared = compared.drop("rank").withColumns({
        "steps": F.array("candidate"), "delay_threshold": F.when(has_threshold, F.lit(threshold)).cast("int"),
    })
    created = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ", timespec="seconds")
    return register_models(spark, compared, created, "spark-ols-1", registry_path, models_path).select(
        "line", "candidate", "n_rows", "n_train", "n_test", "mae", "late_mae", "naive_mae", "chosen"
    )


def recursive_prediction(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                         tempo: int = 30) -> DataFrame:
    """Training rows with the delay that a stop-to-stop model carries forward from the last observed stop."""
    inp = Inputs(spark, root)
    se = inp.stop_events(inp.days(start, end), reused=True)
    return delay_chain.recursive_prediction(se, build_training_set(se, tempo))


def model_scores(spark: SparkSession, root: str, start: str | None = None, end: str | None = None, tempo: int = 30,
                 as_of: str | None = None, training_set: str | None = None) -> DataFrame:
    """Each line's latest stored model and the naive forecast scored overall and around its threshold."""
    inp = Inputs(spark, root)
    rows = models.training_filter(_training_rows(spark, root, start, end, tempo, as_of, training_set))
    return models.model_scores(rows, inp.table("predictors"))


MODEL_SCORES_SQL = ALL_STOP_EVENTS + "," + feature_rows_sql(
    "SELECT unnest(generate_series(0, 86340, 1800)) AS g"
) + "," + _LATEST_CTE + "," + _predict_sql(
    "(SELECT * FROM fm WHERE sequence_diff BETWEEN 1 AND 40 AND label BETWEEN -3000 AND 10000)"
) + """,
seg AS (
  SELECT *, 'all' AS segment FROM scored WHERE predicted_delay IS NOT NULL
  UNION ALL
  SELECT *, CASE WHEN label < delay_threshold THEN 'below' ELSE 'above' END FROM scored
  WHERE predicted_delay IS NOT NULL AND delay_threshold IS NOT NULL)
SELECT line, segment, count(*) AS n, avg(abs(label - predicted_delay)) AS mae,
       avg((label - predicted_delay) * (label - predicted_delay)) AS mse,
       1 - sum((label - predicted_delay) * (label - predicted_delay)) / (var_pop(label) * count(*)) AS r2,
       1 - var_pop(label - predicted_delay) / var_pop(label) AS explained_variance,
       avg(abs(label - naive_pred)) AS naive_mae, avg((label - naive_pred) * (label - naive_pred)) AS naive_mse
FROM seg GROUP BY line, segment
"""


def error_breakdown(spark: SparkSession, root: str, start: str | None = None, end: str | None = None, tempo: int = 30,
                    as_of: str | None = None, training_set: str | None = None) -> DataFrame:
    """The stored models' absolute errors by horizon, label, last delay, rolling count, mission, line."""
    inp = Inputs(spark, root)
    scored = models.apply_latest_model(_training_rows(spark, root, start, end, tempo, as_of, training_set), inp.table("predictors"))
    return models.error_breakdown(scored)


ERROR_BREAKDOWN_SQL = ALL_STOP_EVENTS + "," + feature_rows_sql(
    "SELECT unnest(generate_series(0, 86340, 1800)) AS g"
) + "," + _LATEST_CTE + "," + _predict_sql("fm") + """,
e AS (SELECT *, predicted_delay - label AS err FROM scored WHERE predicted_delay IS NOT NULL),
lv AS (
  SELECT 'horizon' AS level, CAST(sequence_diff AS VARCHAR) AS value1, NULL AS value2, err, naive_abs_error FROM e
  UNION ALL SELECT 'label', CAST(label AS VARCHAR), NULL, err, naive_abs_error FROM e
  UNION ALL SELECT 'last_delay', CAST(last_observed_delay AS VARCHAR), NULL, err, naive_abs_error FROM e
  UNION ALL SELECT 'rolling', CAST(rolling_trips AS VARCHAR), NULL, err, naive_abs_error FROM e
  UNION ALL SELECT 'mission_horizon', mission, CAST(sequence_diff AS VARCHAR), err, naive_abs_error FROM e
  UNION ALL SELECT 'line', line, NULL, err, naive_abs_error FROM e
  UNION ALL SELECT 'line_horizon', line, CAST(sequence_diff AS VARCHAR), err, naive_abs_error FROM e)
SELECT level, value1, value2, count(*) AS n, avg(abs(err)) AS mae, avg(err * err) AS mse,
       avg(naive_abs_error) AS naive_mae
FROM lv GROUP BY level, value1, value2
"""


def naive_error_breakdown(spark: SparkSession, root: str, start: str | None = None, end: str | None = None, tempo: int = 30,
                          as_of: str | None = None, training_set: str | None = None) -> DataFrame:
    """Naive-forecast errors by stop, horizon, mission, line and overall over a training set."""
    return models.naive_error_breakdown(_training_rows(spark, root, start, end, tempo, as_of, training_set))


NAIVE_ERROR_BREAKDOWN_SQL = ALL_STOP_EVENTS + "," + feature_rows_sql(
    "SELECT unnest(generate_series(0, 86340, 1800)) AS g"
) + """,
lv AS (
  SELECT 'stop' AS level, stop_id AS value, naive_abs_error, naive_sq_error FROM fm
  UNION ALL SELECT 'horizon', CAST(sequence_diff AS VARCHAR), naive_abs_error, naive_sq_error FROM fm
  UNION ALL SELECT 'mission', mission, naive_abs_error, naive_sq_error FROM fm
  UNION ALL SELECT 'line', line, naive_abs_error, naive_sq_error FROM fm
  UNION ALL SELECT 'all', NULL, naive_abs_error, naive_sq_error FROM fm)
SELECT level, value, count(*) AS n, avg(naive_abs_error) AS mae, avg(naive_sq_error) AS mse FROM lv GROUP BY level, value
"""


def trip_predictions(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                     instant: int = DEFAULT_INSTANT, features: str = "live") -> DataFrame:
    """At an instant, every stop of every trip with an observed passed stop: state, features, prediction."""
    inp = Inputs(spark, root)
    se = inp.stop_events(inp.days(start, end), reused=True)
    return live.trip_predictions(se, inp.table("predictors"), instant, features)


TRIP_PREDICTIONS_SQL = ALL_STOP_EVENTS + f""",
am AS (SELECT service_date, trip_id, max(stop_sequence) AS s FROM se WHERE observed_sec <= {T} GROUP BY ALL),
anc AS (SELECT am.service_date, am.trip_id, se.stop_sequence AS aseq, se.delay AS adelay, se.scheduled_sec AS asched
        FROM am JOIN se ON se.service_date = am.service_date AND se.trip_id = am.trip_id AND se.stop_sequence = am.s),
stm AS (SELECT service_date, station_id, quantile_cont(delay, 0.5) AS m FROM se
        WHERE scheduled_sec BETWEEN {T - 1800} AND {T + 300} GROUP BY ALL),
tb AS (SELECT service_date, trip_id, min(scheduled_sec) AS lo, max(scheduled_sec) AS hi FROM se GROUP BY ALL),
tr AS (SELECT service_date, count(*) FILTER (WHERE lo <= {T} AND hi >= {T}) AS r FROM tb GROUP BY service_date),
rows AS (
  SELECT se.service_date, se.trip_id, se.stop_sequence, se.stop_id, se.line, se.scheduled_sec, se.observed_sec, se.delay,
         se.scheduled_sec <= {T} AS passed_schedule, se.observed_sec <= {T} AS passed_realtime,
         se.stop_sequence > anc.aseq AS to_predict,
         CASE WHEN se.stop_sequence > anc.aseq THEN anc.adelay END AS last_observed_delay,
         CASE WHEN se.stop_sequence > anc.aseq THEN CAST(se.stop_sequence - anc.aseq AS INTEGER) END AS sequence_diff,
         CASE WHEN se.stop_sequence > anc.aseq THEN CAST(se.scheduled_sec - anc.asched AS INTEGER) END AS scheduled_travel_sec,
         CASE WHEN se.stop_sequence > anc.aseq THEN stm.m END AS station_median_delay,
         CASE WHEN se.stop_sequence > anc.aseq THEN tr.r END AS rolling_trips,
         CASE WHEN se.stop_sequence > anc.aseq THEN se.business_day END AS business_day
  FROM se JOIN anc USING (service_date, trip_id)
  LEFT JOIN stm ON stm.service_date = se.service_date AND stm.station_id = se.station_id
  LEFT JOIN tr ON tr.service_date = se.service_date),
""" + _LATEST_CTE + "," + _predict_sql(
    "rows", ("last_observed_delay", "station_median_delay", "sequence_diff", "scheduled_travel_sec",
             "rolling_trips", "business_day")
) + """
SELECT service_date, trip_id, stop_sequence, stop_id, line, scheduled_sec, observed_sec, delay, passed_schedule,
       passed_realtime, to_predict, last_observed_delay, sequence_diff, scheduled_travel_sec, station_median_delay,
       rolling_trips, business_day, model_id, CASE WHEN to_predict THEN predicted_delay END AS predicted_delay
FROM scored
"""


def predict_trip(spark: SparkSession, root: str, day: str | None = None, instant: int = DEFAULT_INSTANT,
                 trip_id: str | None = None, departures_path: str | None = None,
                 registry_path: str | None = None, timetable_path: str | None = None) -> DataFrame:
    """When a running trip reaches its remaining stops: by timetable, by board and by the line's model.

    Without ``trip_id`` the trip with the most predicted stops answers.
    ``departures_path`` names a kept departures table, ``timetable_path`` a stored
    timetable; both are made from the data folder where they aren't given, and only
    what the day needs is read from them.  ``registry_path`` names a registry of
    trained models, by default the folder's own.
    """
    if timetable_path is None:
        timetable_path = scratch_path(spark, "timetable")
        store_timetable(gtfs.read_raw_feeds(spark, root), timetable_path)
    if departures_path is None:
        departures_path = scratch_path(spark, "departures")
        initialise_departures(spark, read_table(spark, root, "departure_log"), departures_path)
    inp = Inputs(spark, root, departures_path, timetable_path)
    se = inp.stop_events(inp.day(day), reused=True)
    rows = live.trip_predictions(se, _predictors(inp, registry_path), instant).where("to_predict")
    if trip_id is None:
        rows = rows.checkpoint()
        most = rows.groupBy("trip_id").agg(F.count("predicted_delay").alias("n")).orderBy(F.desc("n"), "trip_id").limit(1)
        rows = rows.join(most.select("trip_id"), "trip_id", "left_semi")
    else:
        rows = rows.where(F.col("trip_id") == trip_id)
    names = inp.timetable.stops.select("stop_id", "stop_name")
    scheduled = st.service_timestamp("service_date", "scheduled_sec")
    return rows.join(names, "stop_id", "left").select(
        "service_date", "trip_id", "stop_sequence", "stop_name", scheduled.alias("scheduled_ts"),
        st.service_timestamp("service_date", "observed_sec").alias("board_ts"), "predicted_delay",
        F.timestamp_add("SECOND", F.round("predicted_delay").cast("int"), scheduled).alias("predicted_ts"),
    )


PREDICT_TRIP_SQL = f"""
WITH p AS ({TRIP_PREDICTIONS_SQL}),
d AS (SELECT * FROM p WHERE to_predict AND service_date = (
  SELECT min(CAST(try_strptime(trim(expected_passage_day), '%Y%m%d') AS DATE)) FROM departure_log)),
t AS (SELECT trip_id FROM d GROUP BY trip_id ORDER BY count(predicted_delay) DESC, trip_id LIMIT 1),
s AS (SELECT stop_id, arg_max(stop_name, feed_date) AS stop_name FROM gtfs_stops GROUP BY stop_id)
SELECT d.service_date, d.trip_id, d.stop_sequence, s.stop_name,
       CAST(d.service_date AS TIMESTAMP) + to_seconds(d.scheduled_sec) AS scheduled_ts,
       CAST(d.service_date AS TIMESTAMP) + to_seconds(d.observed_sec) AS board_ts, d.predicted_delay,
       CAST(d.service_date AS TIMESTAMP) + to_seconds(d.scheduled_sec + CAST(round(d.predicted_delay) AS BIGINT)) AS predicted_ts
FROM d JOIN t USING (trip_id) LEFT JOIN s ON s.stop_id = d.stop_id
"""
