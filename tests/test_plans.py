"""Physical plans: no joins of all pairs, no row-at-a-time Python, filters reach the scan."""

import os

from delaycast.operators import snapshots
from delaycast.plans import model_jobs
from delaycast.plans.inputs import Inputs

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_rows_have_no_pair_joins(spark, data_root):
    inp = Inputs(spark, os.path.join(data_root, "sf0.001"))
    se = inp.stop_events(inp.all_days())
    plan = _plan(model_jobs.build_training_set(se, 30))
    assert not any(p in plan for p in PAIR_JOINS + PYTHON_EVAL), plan


def test_day_filter_reaches_the_log_scan(spark, data_root):
    from pyspark.sql import functions as F

    from delaycast.sources import departures

    inp = Inputs(spark, os.path.join(data_root, "sf0.001"))
    final = departures.final_departures(inp.log).where(F.col("station_id") == "8700001")
    plan = _plan(final)
    assert "PushedFilters: [IsNotNull(station_id), EqualTo(station_id,8700001)]" in plan, plan


def test_snapshot_grid_explodes_only_rolling_instants(spark, data_root):
    inp = Inputs(spark, os.path.join(data_root, "sf0.001"))
    se = inp.stop_events(inp.all_days())
    rolling = snapshots.rolling_snapshots(se, 0, 86340, 1800)
    full = se.select("service_date", "trip_id").distinct().count() * (86340 // 1800 + 1)
    assert rolling.count() < full / 4
