"""Per-line least squares against NumPy on small made-up rows."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from delaycast.operators import models


def _rows(spark, seed=3, n=60):
    rng = np.random.default_rng(seed)
    out = []
    for line, scale in (("C", 1.0), ("D", 3.0)):
        for _ in range(n):
            x1, x2 = rng.normal(100, 30), rng.integers(1, 10)
            y = 5 + 0.8 * x1 - 7 * x2 + rng.normal(0, 2) * scale
            out.append((line, float(x1), int(x2), True, float(y)))
    return spark.createDataFrame(out, "line string, a double, b int, const_flag boolean, label double")


def test_linear_fit_matches_numpy(spark):
    df = _rows(spark)
    got = {r.line: r for r in models.linear_fit(df, ["a", "b", "const_flag"]).collect()}
    pdf = df.toPandas()
    for line, g in pdf.groupby("line"):
        X = np.column_stack([np.ones(len(g)), g["a"], g["b"]])
        beta, *_ = np.linalg.lstsq(X, g["label"], rcond=None)
        r = got[line]
        assert r.n_rows == len(g)
        assert np.allclose(r.coefficients[:2], beta[1:], rtol=1e-6, atol=1e-6)
        assert r.coefficients[2] == 0.0  # constant feature gets coefficient 0
        assert abs(r.intercept - beta[0]) < 1e-5
        mse = float(np.mean((g["label"] - X @ beta) ** 2))
        assert abs(r.mse - mse) < 1e-6 * max(1.0, mse)


def test_polynomial_fit_error_matches_numpy(spark):
    df = _rows(spark, seed=5)
    got = {r.line: r for r in models.polynomial_fit(df, ["a", "b"]).collect()}
    pdf = df.toPandas()
    for line, g in pdf.groupby("line"):
        z = [(g[c] - g[c].mean()) / g[c].std(ddof=0) for c in ("a", "b")]
        terms = z + [z[i] * z[j] for i, j in itertools.combinations_with_replacement(range(2), 2)]
        X = np.column_stack([np.ones(len(g))] + terms)
        beta, *_ = np.linalg.lstsq(X, g["label"], rcond=None)
        mse = float(np.mean((g["label"] - X @ beta) ** 2))
        assert got[line].n_terms == 6
        assert abs(got[line].mse - mse) < 1e-6 * max(1.0, mse)


def test_predict_uses_latest_model_and_named_features(spark):
    preds = spark.createDataFrame(
        [(1, "2024-01-01 00:00:00", "C", ["a", "b"], [2.0, 1.0], 10.0, None),
         (2, "2024-01-02 00:00:00", "C", ["b"], [3.0], 1.0, 60),
         (3, "2024-01-02 00:00:00", "D", ["missing_feature"], [1.0], 0.0, None)],
        "model_id long, created_ts string, line string, features array<string>, coefficients array<double>, "
        "intercept double, delay_threshold int",
    ).withColumn("created_ts", F.col("created_ts").cast("timestamp_ntz")).withColumns(
        {"library_version": F.lit("x"), "model_path": F.lit("p")}
    )
    rows = spark.createDataFrame([("C", 4.0, 5), ("D", 1.0, 1), ("E", 1.0, 1)], "line string, a double, b int")
    # only "b" is a known feature name in this frame's columns
    out = {r.line: r for r in models.apply_latest_model(rows.withColumnRenamed("b", "sequence_diff"),
                                                         preds.withColumn("features", F.array(F.lit("sequence_diff"))).where("model_id = 2")).collect()}
    assert out["C"].model_id == 2 and out["C"].predicted_delay == 1.0 + 3.0 * 5
    assert out["D"].model_id is None and out["D"].predicted_delay is None
    latest = {r.line: r.model_id for r in models.latest_models(preds).collect()}
    assert latest == {"C": 2, "D": 3}


def test_split_is_deterministic_and_near_seventy_percent(spark):
    df = spark.range(20000).select(
        F.lit("2024-01-01").cast("date").alias("service_date"), F.lit(0).alias("snapshot_sec"),
        F.col("id").cast("string").alias("trip_id"), F.lit(1).alias("stop_sequence"),
    )
    a = models.assign_sides(df, seed=7)
    share = a.where("side = 'train'").count() / 20000
    assert 0.68 <= share <= 0.72
    b = models.assign_sides(df, seed=7)
    assert a.join(b, ["trip_id"]).where(a.side != b.side).count() == 0


def test_linear_fit_job_on_stored_training_rows(spark, data_root):
    """The per-line fit over a real training set reaches NumPy's least-squares error."""
    import os

    from delaycast.plans import model_jobs

    folder = os.path.join(data_root, "sf0.01")
    rows = models.training_filter(model_jobs.training_set_build(spark, folder))
    feats = list(model_jobs.DEFAULT_FEATURES)
    got = {r.line: r for r in models.linear_fit(rows, feats).collect()}
    pdf = rows.toPandas()
    pdf["business_day"] = pdf["business_day"].astype(float)
    for line, g in pdf.groupby("line"):
        X = np.column_stack([np.ones(len(g))] + [g[f].astype(float) for f in feats])
        beta, *_ = np.linalg.lstsq(X, g["label"].astype(float), rcond=None)
        mse = float(np.mean((g["label"] - X @ beta) ** 2))
        assert got[line].n_rows == len(g)
        assert abs(got[line].mse - mse) <= 1e-6 * max(1.0, mse), line
        pred = got[line].intercept + np.column_stack([g[f].astype(float) for f in feats]) @ np.array(got[line].coefficients)
        assert np.allclose(pred, X @ beta, atol=1e-4 * max(1.0, float(np.abs(X @ beta).max())))
