"""Backtests against recomputation from a log that is cut off; the daily cycle against separate fits."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from delaycast.operators import events, forecasts, models, snapshots
from delaycast.plans import model_jobs, replay_jobs
from delaycast.plans.inputs import Inputs
from delaycast.sources.departures import final_departures, typed_log

KEY = ["service_date", "snapshot_sec", "trip_id", "stop_sequence"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_equal_those_of_a_cut_off_log(spark, data_root, folder):
    inp = Inputs(spark, os.path.join(data_root, folder))
    scheduled = events.scheduled_stops(inp.timetable, inp.all_days()).checkpoint()
    replayed = forecasts.rows_as_known(scheduled, forecasts.forecast_versions(typed_log(inp.log)), 0, 84600, 1800).toPandas()
    busiest = replayed.groupby(["service_date", "snapshot_sec"]).size().nlargest(3).index
    assert len(busiest)
    final = inp.stop_events(inp.all_days(), reused=True).select("service_date", "trip_id", "stop_sequence", F.col("delay").alias("actual"))
    for day, instant in busiest:
        now = str(pd.Timestamp(day) + pd.Timedelta(seconds=instant))
        requested = F.to_timestamp_ntz(F.concat("request_day", F.lit(" "), "request_time"), F.lit("yyyyMMdd HH:mm:ss"))
        known = final_departures(inp.log.where(requested <= F.lit(now).cast("timestamp_ntz")))
        se = events.stop_events(inp.timetable, known, (str(day), str(day)))
        rows = snapshots.feature_rows(se, instant, instant, 1, as_of=now, labeled_only=False)
        want = rows.join(final, ["service_date", "trip_id", "stop_sequence"], "left").toPandas().sort_values(KEY).reset_index(drop=True)
        got = replayed[(replayed.service_date == day) & (replayed.snapshot_sec == instant)].sort_values(KEY).reset_index(drop=True)
        pd.testing.assert_frame_equal(got[sorted(got)], want[sorted(want)], check_dtype=False)


def test_only_models_that_existed_predict(spark):
    feature = [("last_observed_delay", 60.0)]
    rows = spark.createDataFrame([("A", t, 60) for t in (0, 3600, 7200, 10800)] + [("B", 7200, 60)], "line string, snapshot_sec int, last_observed_delay bigint")
    rows = rows.withColumn("service_date", F.lit("2024-01-08").cast("date"))
    registry = spark.createDataFrame(
        [(i, "A", t, [feature[0][0]], [c], 0.0) for i, t, c in ((1, "2024-01-08 01:00:00", 1.0), (2, "2024-01-08 02:00:01", 2.0), (3, "2024-01-08 02:00:01", 3.0))],
        "model_id long, line string, created_ts string, features array<string>, coefficients array<double>, intercept double",
    ).withColumn("created_ts", F.col("created_ts").cast("timestamp_ntz"))
    got = {(r.line, r.snapshot_sec): r.model_pred for r in forecasts.predict_as_known(rows, registry).collect()}
    assert got == {("A", 0): None, ("A", 3600): 60.0, ("A", 7200): 60.0, ("A", 10800): 180.0, ("B", 7200): None}


def test_backtest_counts_every_row_with_a_final_delay(spark, data_root):
    rows = replay_jobs.forecast_backtest(spark, os.path.join(data_root, "sf0.001"), tempo=60).collect()
    assert rows and all(r.n >= r.n_model and r.sequence_diff > 0 for r in rows)
    for r in rows:
        assert (r.model_mae is None) == (r.n_model == 0) == (r.model_wins is None)


def test_daily_cycle(spark, data_root, tmp_path):
    root, base = os.path.join(data_root, "sf0.001"), str(tmp_path / "cycle")
    whole = {(r.service_date, r.line): r for r in replay_jobs.daily_cycle(spark, root, "2024-03-25", "2024-03-28").collect()}
    first = {(r.service_date, r.line): r for r in replay_jobs.daily_cycle(spark, root, "2024-03-25", "2024-03-27", base=base).collect()}
    replay_jobs.daily_cycle(spark, root, "2024-03-27", "2024-03-27", base=base)  # a day run again
    more = {(r.service_date, r.line): r for r in replay_jobs.daily_cycle(spark, root, "2024-03-28", "2024-03-28", base=base).collect()}
    together = first | more
    assert together.keys() == whole.keys() and len({d for d, _ in whole}) == 4

    def same(a, b):
        return a == b if a is None or b is None else math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)

    rows = models.training_filter(model_jobs.read_training_set(spark, base + "/training_set/feature_matrix")).cache()
    for day in sorted({d for d, _ in whole}):
        before = {r.line: r for r in models.linear_fit(rows.where(F.col("service_date") < day), model_jobs.DEFAULT_FEATURES).collect()}
        for (d, line), r in whole.items():
            if d == day:
                fit = before.get(line)
                assert r.n_train == (fit.n_rows if fit else 0)
                assert same(r.intercept, fit.intercept if fit else None) and same(r.mae, together[d, line].mae) and (r.mae is None) == (fit is None)
    registry = spark.read.parquet(base + "/registry")
    assert registry.groupBy("line", "service_date").count().where("count > 1").count() == 0
