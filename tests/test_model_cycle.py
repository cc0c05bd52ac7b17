"""Train on a stored set, register, predict with what was registered; predictions carried stop by stop."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaycast.operators import models
from delaycast.plans import event_jobs, ingest_jobs, model_jobs
from delaycast.plans.inputs import Inputs


@pytest.fixture(scope="module")
def stored_set(spark, data_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("cycle") / "set")
    model_jobs.training_set_build(spark, os.path.join(data_root, "sf0.001"), out_path=out)
    return out


def test_chosen_models_predict_as_they_were_scored(spark, data_root, stored_set, tmp_path):
    root, reg = os.path.join(data_root, "sf0.001"), str(tmp_path / "registry")
    got = model_jobs.model_selection(spark, root, training_set=stored_set, registry_path=reg, models_path=str(tmp_path / "models")).toPandas()
    assert (got.groupby("line").size() == len(models.CANDIDATES)).all()
    assert (got.groupby("line")[["n_rows", "n_test"]].nunique() == 1).all().all()
    for _, g in got.groupby("line"):
        scored = g.dropna(subset=["mae"])
        assert list(g.candidate[g.chosen]) == ([scored.loc[scored.mae.idxmin(), "candidate"]] if len(scored) else [])
    rows = models.assign_sides(models.training_filter(model_jobs.read_training_set(spark, stored_set + "/feature_matrix")))
    again = models.apply_latest_model(rows.where("side = 'test'"), spark.read.parquet(reg))
    error = {r.line: r.e for r in again.groupBy("line").agg(F.avg(F.abs(F.col("label") - F.col("predicted_delay"))).alias("e")).collect()}
    chosen = got[got.chosen]
    assert len(chosen) and np.allclose(chosen.mae, [error[x] for x in chosen.line])


def test_retraining_one_line_keeps_the_others_and_predicts(spark, data_root, stored_set, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    reg, saved = str(tmp_path / "registry"), str(tmp_path / "models")
    rows = models.training_filter(model_jobs.read_training_set(spark, stored_set + "/feature_matrix"))
    lines = [r.line for r in rows.groupBy("line").count().orderBy(F.desc("count")).limit(2).collect()]
    first = model_jobs.model_training(spark, root, lines=lines, registry_path=reg, models_path=saved, run_ts="2024-05-01 00:00:00")
    assert {r.line for r in first.collect()} == set(lines)
    model_jobs.model_training(spark, root, lines=lines[:1], registry_path=reg, models_path=saved, run_ts="2024-05-02 00:00:00")
    registry = spark.read.parquet(reg)
    assert registry.count() == 3 and registry.where("training_start IS NULL OR training_start = ''").count() == 0
    for r in registry.collect():  # every registered model is still where its row says
        assert spark.read.parquet(r.model_path).count() == 1
    busiest = rows.where(F.col("line") == lines[0]).groupBy("snapshot_sec").count().orderBy(F.desc("count")).first()[0]
    predicted = model_jobs.predict_delay(spark, root, instant=busiest, registry_path=reg).where("predicted_delay IS NOT NULL")
    assert {r.line for r in predicted.select("line").distinct().collect()} <= set(lines)
    assert predicted.count() > 0


def test_threshold_fit_learns_from_late_rows_only(spark, data_root, stored_set):
    root = os.path.join(data_root, "sf0.001")
    rows = models.training_filter(model_jobs.read_training_set(spark, stored_set + "/feature_matrix")).toPandas()
    for given, column, on in (({"delay_threshold": 120}, "label", "label"), ({"last_delay_threshold": 60}, "last_observed_delay", "last_delay")):
        want = rows[rows[column] >= next(iter(given.values()))].groupby("line").size().to_dict()
        got = model_jobs.threshold_fit(spark, root, training_set=stored_set, **given).collect()
        assert {r.line: r.n_rows for r in got} == want and {r.threshold_on for r in got} == {on}
    plain = model_jobs.threshold_fit(spark, root, training_set=stored_set).collect()
    assert {r.line: r.n_rows for r in plain} == rows.groupby("line").size().to_dict()
    assert all(r.threshold_on is None and r.threshold is None for r in plain)
    with pytest.raises(ValueError):
        model_jobs.threshold_fit(spark, root, delay_threshold=1, last_delay_threshold=1, training_set=stored_set)


def test_trips_stay_on_one_side(spark, data_root, stored_set):
    sides = model_jobs.train_test_split(spark, os.path.join(data_root, "sf0.001"), split_by="trip", training_set=stored_set).toPandas()
    assert (sides.groupby(["service_date", "trip_id"]).side.nunique() == 1).all() and set(sides.side) == {"train", "test"}


def test_recursive_prediction_by_brute_force(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    se = event_jobs.stop_events(spark, root).toPandas().sort_values(["service_date", "trip_id", "stop_sequence"])
    trips = {k: g[["stop_sequence", "scheduled_sec", "delay"]].to_numpy(float) for k, g in se.groupby(["service_date", "trip_id"])}
    line_of = dict(zip(zip(se.service_date, se.trip_id), se.line))
    steps: dict = {}
    for k, stops in trips.items():
        for a, b in zip(stops, stops[1:]):
            if b[0] == a[0] + 1 and not np.isnan([a[2], b[2]]).any():
                steps.setdefault(line_of[k], []).append((1, a[2], b[1] - a[1], b[2]))
    fits = {}
    for line, s in steps.items():
        x = np.array(s)
        fits[line] = np.linalg.lstsq(x[:, :3], x[:, 3], rcond=None)[0]
    rows = model_jobs.recursive_prediction(spark, root).collect()
    targets = {(r.service_date, r.snapshot_sec, r.trip_id, r.stop_sequence): r for r in model_jobs.training_set_build(spark, root).collect()}
    assert len(rows) == len(targets) > 0
    for r in rows:
        t = targets[(r.service_date, r.snapshot_sec, r.trip_id, r.stop_sequence)]
        delay, stops = float(t.last_observed_delay), trips[(r.service_date, r.trip_id)]
        for a, b in zip(stops, stops[1:]):
            if t.stop_sequence - t.sequence_diff < b[0] <= t.stop_sequence:
                delay = fits[r.line] @ [1, delay, b[1] - a[1]]
        assert r.label == t.label and abs(r.recursive_pred - delay) < 1e-4 * max(1, abs(delay))


def test_stored_departures_answer_like_the_log(spark, data_root, tmp_path):
    root, base = os.path.join(data_root, "sf0.001"), str(tmp_path / "kept")
    inp = Inputs(spark, root)
    ingest_jobs.initialise_departures(spark, inp.log, base)
    want = sorted(map(tuple, model_jobs.predict_trip(spark, root).collect()))
    assert want and sorted(map(tuple, model_jobs.predict_trip(spark, root, departures_path=base).collect())) == want
    day, trip = want[0][0].isoformat(), want[0][1]
    kept = Inputs(spark, root, base)
    plan = kept.stop_events((day, day))._jdf.queryExecution().executedPlan().toString()
    assert "departure_log" not in plan and "PartitionFilters: [isnotnull(service_date" in plan
    assert sorted(map(tuple, model_jobs.predict_trip(spark, root, day, trip_id=trip, departures_path=base).collect())) == want
    assert model_jobs.predict_trip(spark, root, day, trip_id="unknown").count() == 0
