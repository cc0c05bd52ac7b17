"""Reports on the tiny made-up network."""

import tempfile

import numpy as np
import pytest
import tiny_network as tn
from pyspark.sql import functions as F

from delaycast.operators import reports
from delaycast.plans import event_jobs


def _root(spark):
    root = tempfile.mkdtemp(prefix="tiny-")
    tn.write_tables(spark, root, tn.worked_example_tables())
    return root


def test_route_section_filters(spark):
    root = _root(spark)
    s1, s2 = "StopPoint:OVT8700001", "StopPoint:OVT8700002"
    base = event_jobs.route_section(spark, root, tn.DAY_ISO, "OVTSN100001F01", min_stops=4)
    rows = {r.trip_id: r for r in base.collect()}
    assert set(rows) == {"OVTSN100001F01", "OVTSN100002F01", "OVTSN100003F01"}
    assert rows["OVTSN100002F01"].positions == [0, 1, 2, 3]
    none = event_jobs.route_section(spark, root, tn.DAY_ISO, "OVTSN100001F01", 4, passes_by_all=[s1, "StopPoint:X"])
    assert none.count() == 0
    some = event_jobs.route_section(spark, root, tn.DAY_ISO, "OVTSN100001F01", 4, passes_by_one=["StopPoint:X", s2])
    assert some.count() == 3


def test_timetable_matrix_and_trajectories(spark):
    root = _root(spark)
    m = {r.trip_id: r.times for r in event_jobs.timetable_matrix(spark, root, tn.DAY_ISO, "C").collect()}
    midnight = 1704672000  # 2024-01-08 00:00 read as UTC
    assert m["OVTSN100001F01"]["StopPoint:OVT8700001"] == midnight + 8 * 3600
    traj = {r.trip: r for r in event_jobs.trip_trajectories(spark, root, tn.DAY_ISO).collect()}
    a = traj["OVTSN100001F01"]
    assert (a.begin, a.end) == (midnight + 8 * 3600, midnight + 8 * 3600 + 15 * 60)
    assert [s.stop_id[-1] for s in a.stops] == ["1", "2", "3", "4"]


@pytest.mark.parametrize("q", [0.0, 0.25, 0.5, 0.9, 0.999, 1.0])
def test_exact_quantile_over_many_ranges(spark, q):
    rng = np.random.default_rng(7)
    values = [*rng.normal(0, 100, 300).tolist(), *[12.1] * 300, 5000.0]  # half of them tie
    rows = spark.createDataFrame([(v,) for v in values], "value double").withColumn("part", F.floor(F.col("value") / 50).cast("int"))
    got = spark.range(1).select(reports.exact_quantile(rows, "value", q)).collect()[0][0]
    assert np.isclose(got, np.quantile(values, q), rtol=1e-12)
    assert spark.range(1).select(reports.exact_quantile(rows.where("false"), "value", q)).collect()[0][0] is None
