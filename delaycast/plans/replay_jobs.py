"""Replays of past days: forecasts as they were known, and the daily cycle of training and prediction."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaycast.operators import events, forecasts, models
from delaycast.operators.schedule import restrict_days
from delaycast.plans.ingest_jobs import board_ingest
from delaycast.plans.inputs import Inputs
from delaycast.plans.model_jobs import DEFAULT_FEATURES, read_training_set, training_set_build
from delaycast.session import ensure_checkpoint_dir, scratch_path
from delaycast.sources import store
from delaycast.sources.departures import typed_log


def forecast_backtest(spark: SparkSession, root: str, start: str | None = None, end: str | None = None, tempo: int = 30) -> DataFrame:
    """How far the board's, the naive and the stored models' forecasts were off, knowing only what was known then.

    Every ``tempo`` minutes of each day, the features and forecasts of upcoming
    stops are rebuilt from the writes requested until then, and compared with the
    final delays.
    """
    ensure_checkpoint_dir(spark)
    inp = Inputs(spark, root)
    scheduled = events.scheduled_stops(inp.timetable, inp.days(start, end)).checkpoint()
    step = tempo * 60
    rows = forecasts.rows_as_known(scheduled, forecasts.forecast_versions(typed_log(inp.log)), 0, (86340 // step) * step, step)
    return forecasts.forecast_errors(forecasts.predict_as_known(rows, inp.table("predictors")))


MODEL_SCHEMA = "line string, n_rows bigint, coefficients array<double>, intercept double, mse double, service_date date, training_start date"


def models_by_day(moments: DataFrame, n_features: int) -> DataFrame:
    """One model per line and day, fitted on all rows up to and including that day.

    ``moments`` holds each day's sums per line.  Running totals over the days give
    every fit, so no row is read again when a day is added.
    """
    so_far = Window.partitionBy("line").orderBy("service_date").rowsBetween(Window.unboundedPreceding, 0)
    total = {"low": F.min, "high": F.max}
    names = [c for c in moments.columns if c not in ("line", "service_date")]
    running = moments.select("line", "service_date", F.min("service_date").over(so_far).alias("training_start"),
                             *[total.get(c.rstrip("0123456789"), F.sum)(c).over(so_far).alias(c) for c in names])
    solve = models.make_line_solver(n_features)

    def fit(days):
        fits = solve(days)
        fits["service_date"] = days["service_date"].to_numpy()
        fits["training_start"] = days["training_start"].to_numpy()
        return fits

    return running.groupBy("line", "service_date").applyInPandas(fit, MODEL_SCHEMA)


def daily_cycle(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                features: list[str] | None = None, base: str | None = None) -> DataFrame:
    """Every day: store its training rows, predict them with the models of the day before, retrain all lines.

    Below ``base`` lie the training rows, each day's sums and the model registry,
    all by service day.  Running further days later goes on from there and gives
    what one run over all days gives; running a day again replaces its rows and
    models.  A model serves until the line's next day with training rows.
    """
    base = base or scratch_path(spark, "daily_cycle")
    feats = list(features or DEFAULT_FEATURES)
    observed = scratch_path(spark, "observed")
    board_ingest(spark, root, observed)
    days = Inputs(spark, root, observed).days(start, end)
    set_path, sums_path, registry_path = (os.path.join(base, x) for x in ("training_set", "moments", "registry"))
    training_set_build(spark, root, start, end, out_path=set_path, departures_path=observed)
    in_days = lambda t: restrict_days(t, days)
    rows = models.training_filter(in_days(read_training_set(spark, os.path.join(set_path, "feature_matrix"))))
    rows = rows.where(F.col("label").isNotNull()).na.drop(subset=feats)

    sums = rows.groupBy("line", "service_date").agg(*models.fit_sums([models.feature_value(f) for f in feats], F.col("label").cast("double")))
    store.replace_days(sums, sums_path, in_days, "line")
    kept = spark.read.schema(sums.schema).parquet(sums_path).where("line IS NOT NULL")
    trained = models_by_day(kept, len(feats)).select(
        "line", F.col("training_start").cast("string").alias("training_start"), F.col("service_date").cast("string").alias("training_end"),
        F.array(*map(F.lit, feats)).alias("features"), "coefficients", "intercept", F.col("n_rows").alias("n_train"),
        F.to_json(F.struct("mse")).alias("scores"), "service_date",
    )
    store.replace_days(in_days(trained), registry_path, in_days, "line")

    saved = spark.read.schema(trained.schema).parquet(registry_path).where("line IS NOT NULL")
    # the days on which a line has rows are those on which it is trained: each model serves the next of them
    serves = F.lead("service_date").over(Window.partitionBy("line").orderBy("service_date"))
    serving = saved.select("line", serves.alias("service_date"), "features", "coefficients", "intercept", "n_train").where("service_date IS NOT NULL")
    predicted = rows.join(serving, ["line", "service_date"], "left").withColumn("prediction", models.predict_column(feats))
    return predicted.groupBy("service_date", "line").agg(
        F.count("*").alias("n_rows"), F.coalesce(F.max("n_train"), F.lit(0)).cast("bigint").alias("n_train"),
        F.first("coefficients").alias("coefficients"), F.first("intercept").alias("intercept"),
        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae"), F.avg(F.abs(F.col("label") - F.col("naive_pred"))).alias("naive_mae"),
    )
