"""Models trained on the features that live prediction serves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators import live, models
from delaycast.operators.schedule import restrict_days
from delaycast.plans.inputs import Inputs
from delaycast.plans.model_jobs import DEFAULT_FEATURES, build_training_set, register_models
from delaycast.session import scratch_path
from delaycast.sources import store


def mark_training_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """``rows`` with ``training``: whether their day lies in the first 70% (rounded down) of the range of ``days``."""
    span = days.agg(F.min("service_date").alias("lo"), F.max("service_date").alias("hi"))
    last = span.select(F.date_add("lo", (F.floor((F.datediff("hi", "lo") + 1) * 7 / 10) - 1).cast("int"))).scalar()
    return rows.withColumn("training", F.col("service_date") <= last)


def live_model_training(spark: SparkSession, root: str, start: str | None = None, end: str | None = None, tempo: int = 30,
                        rows_path: str | None = None, registry_path: str | None = None, models_path: str | None = None,
                        run_ts: str | None = None) -> DataFrame:
    """Train each line on live features and compare it, on later days, with the model trained on offline features.

    The live rows are stored by service day in ``rows_path``; the live models are
    saved and registered like those of other training jobs.
    """
    inp = Inputs(spark, root)
    days = inp.days(start, end)
    se = inp.stop_events(days, reused=True)
    step = tempo * 60
    live_rows = live.live_training_rows(se, 0, (86340 // step) * step, step)
    live_rows = store.replace_days(live_rows, rows_path or scratch_path(spark, "live_rows"), lambda t: restrict_days(t, days), "trip_id")
    if isinstance(days, tuple):
        days = spark.range(1).select(F.explode(F.array(*[F.lit(d).cast("date") for d in days])).alias("service_date"))

    def kept(rows: DataFrame) -> DataFrame:
        return mark_training_days(models.training_filter(rows).where("line IS NOT NULL"), days)

    live_rows, offline = kept(live_rows), kept(build_training_set(se, tempo)).where("training")
    names = F.array(*map(F.lit, DEFAULT_FEATURES))
    live_fit = models.linear_fit(live_rows.where("training"), DEFAULT_FEATURES).select("line", F.col("n_rows").alias("n_live"), "coefficients", "intercept")
    offline_fit = models.linear_fit(offline, DEFAULT_FEATURES).select(
        "line", F.col("n_rows").alias("n_offline"), F.struct(names.alias("features"), "coefficients", "intercept").alias("offline")
    )
    fits = live_rows.groupBy("line").agg(F.min("service_date").alias("first_day"), F.max(F.when(F.col("training"), F.col("service_date"))).alias("last_day"))
    fits = fits.join(live_fit, "line", "left").join(offline_fit, "line", "left").withColumn("features", names).checkpoint()

    tested = live_rows.where("NOT training").join(fits.select("line", "features", "coefficients", "intercept", "offline"), "line")
    tested = tested.withColumn("live_pred", models.predict_column(DEFAULT_FEATURES)).drop("features", "coefficients", "intercept")
    tested = tested.select("*", "offline.*").withColumn("offline_pred", models.predict_column(DEFAULT_FEATURES))
    error = lambda c: F.avg(F.abs(F.col("label") - F.col(c)))
    scores = tested.groupBy("line").agg(
        F.count("*").alias("n_test"), error("live_pred").alias("mae"), error("offline_pred").alias("offline_mae"), error("last_observed_delay").alias("naive_mae")
    )
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    result = fits.drop("offline").join(scores, "line", "left").select(
        "line", count("n_live"), count("n_offline"), count("n_test"), "features", "coefficients", "intercept", "mae", "offline_mae", "naive_mae", "first_day", "last_day",
        (count("n_live") + count("n_test")).alias("n_rows"), count("n_live").alias("n_train"), F.array(F.lit("regressor")).alias("steps"), F.lit(None).cast("int").alias("delay_threshold"),
    )
    created = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ", timespec="seconds")
    return register_models(spark, result, created, "spark-ols-live-1", registry_path, models_path).select(
        "line", "n_live", "n_offline", "n_test", "coefficients", "intercept", F.col("mae").alias("live_mae"), "offline_mae", "naive_mae"
    )
