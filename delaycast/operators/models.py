"""Per-line delay models: least squares from sufficient statistics, scoring, registry.

Fitting never gathers a line's rows in one place.  One aggregation pass
computes, per line, the count and the sums of x, y, x*x' and x*y (partial
aggregation makes this a tree reduction, so a line holding a third of all
rows costs no more than any other); a tiny grouped-pandas step then solves
each line's normal equations from those k*k numbers.  A feature that is
constant over a line's rows gets coefficient 0; predictions do not depend on
feature scaling.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Numeric features a stored model may name; business_day counts as 1 or 0.
NUMERIC_FEATURES = (
    "last_observed_delay", "station_median_delay", "line_median_delay", "sequence_diff",
    "scheduled_travel_sec", "rolling_trips", "business_day", "direction_id",
)


def feature_value(name: str) -> Column:
    c = F.col(name)
    if name == "business_day":
        return F.when(c, F.lit(1.0)).when(~c, F.lit(0.0))
    return c.cast("double")


def training_filter(rows: DataFrame, lines: list[str] | None = None, min_diff: int = 1, max_diff: int = 40,
                    min_label: int = -3000, max_label: int = 10000) -> DataFrame:
    """Rows used for training: chosen lines, horizon and label within inclusive bounds."""
    out = rows.where(F.col("sequence_diff").between(min_diff, max_diff) & F.col("label").between(min_label, max_label))
    if lines is not None:
        out = out.where(F.col("line").isin(list(lines)))
    return out


def assign_sides(rows: DataFrame, seed: int = 42, split_by: str = "row", train_share: float = 0.7) -> DataFrame:
    """Deterministic pseudo-random 70/30 split from a hash of the row (or trip) key and seed."""
    if split_by == "row":
        key = [F.col("service_date"), F.col("snapshot_sec"), F.col("trip_id"), F.col("stop_sequence")]
    elif split_by == "trip":
        key = [F.col("service_date"), F.col("trip_id")]
    else:
        raise ValueError("split_by must be 'row' or 'trip'")
    bucket = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(10000))
    return rows.withColumn("side", F.when(bucket < int(train_share * 10000), "train").otherwise("test"))


def fit_sums(xs: list[Column], y: Column) -> list[Column]:
    """Sums from which ``make_line_solver`` fits y on xs; sums of separate days add up."""
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(x).alias(f"sx{i}") for i, x in enumerate(xs)]
    aggs += [F.min(x).alias(f"low{i}") for i, x in enumerate(xs)] + [F.max(x).alias(f"high{i}") for i, x in enumerate(xs)]
    aggs += [F.sum(x * y).alias(f"sxy{i}") for i, x in enumerate(xs)]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"sxx{i}_{j}") for i, j in itertools.combinations_with_replacement(range(k), 2)]
    return aggs


def make_line_solver(k: int):
    """A grouped-pandas function solving each line's least squares from its sums.

    It is self-contained (imports inside, no module globals) so executors can
    run it without this package installed.
    """

    def solve(pdf):
        import itertools as it

        import numpy as np
        import pandas as pd

        out = []
        for _, r in pdf.iterrows():
            n = float(r["n"])
            sx = np.array([r[f"sx{i}"] for i in range(k)], dtype=float)
            sxy = np.array([r[f"sxy{i}"] for i in range(k)], dtype=float)
            sxx = np.zeros((k, k))
            for i, j in it.combinations_with_replacement(range(k), 2):
                sxx[i, j] = sxx[j, i] = r[f"sxx{i}_{j}"]
            mx, my = sx / n, float(r["sy"]) / n
            cxx = sxx - n * np.outer(mx, mx)
            cxy = sxy - n * mx * my
            cyy = float(r["syy"]) - n * my * my
            live = np.array([r[f"low{i}"] < r[f"high{i}"] for i in range(k)], dtype=bool) & (np.diag(cxx) > 0)
            beta = np.zeros(k)
            if live.any():
                spread = np.sqrt(np.diag(cxx)[live])  # one scale for all, so that small features count too
                beta[live] = np.linalg.lstsq(cxx[np.ix_(live, live)] / np.outer(spread, spread), cxy[live] / spread, rcond=None)[0] / spread
            intercept = my - float(beta @ mx)
            sse = cyy - 2 * float(beta @ cxy) + float(beta @ cxx @ beta)
            out.append({
                "line": r["line"], "n_rows": int(n), "coefficients": beta.tolist(),
                "intercept": intercept, "mse": max(sse, 0.0) / n,
            })
        return pd.DataFrame(out, columns=["line", "n_rows", "coefficients", "intercept", "mse"])

    return solve


FIT_SCHEMA = "line string, n_rows bigint, coefficients array<double>, intercept double, mse double"


def fit_by_line(rows: DataFrame, xs: list[Column], y: Column) -> DataFrame:
    """Least squares of y on xs per line: (line, n_rows, coefficients, intercept, mse)."""
    stats = rows.groupBy("line").agg(*fit_sums(xs, y))
    return stats.groupBy("line").applyInPandas(make_line_solver(len(xs)), FIT_SCHEMA)


def linear_fit(rows: DataFrame, features: list[str]) -> DataFrame:
    """Per-line least squares of label on the named features, no split."""
    xs = [feature_value(f) for f in features]
    clean = rows.where(F.col("label").isNotNull())
    for f in features:
        clean = clean.where(F.col(f).isNotNull())
    return fit_by_line(clean, xs, F.col("label").cast("double"))


def _polynomial(rows: DataFrame, features: list[str]) -> DataFrame:
    """Per-line fit on standardised features and all their degree-two products, with the features' moments."""
    clean = rows.where(F.col("label").isNotNull())
    for f in features:
        clean = clean.where(F.col(f).isNotNull())
    base = clean.select("line", F.col("label").cast("double").alias("_y"),
                        *[feature_value(f).alias(f"_f{i}") for i, f in enumerate(features)])
    k = len(features)
    moments = base.groupBy("line").agg(
        *[F.avg(f"_f{i}").alias(f"_m{i}") for i in range(k)],
        *[F.stddev_pop(f"_f{i}").alias(f"_s{i}") for i in range(k)],
    )
    z = base.join(moments, "line").select(
        "line", "_y",
        *[F.when(F.col(f"_s{i}") > 0, (F.col(f"_f{i}") - F.col(f"_m{i}")) / F.col(f"_s{i}")).otherwise(F.lit(0.0)).alias(f"_z{i}")
          for i in range(k)],
    )
    zs = [F.col(f"_z{i}") for i in range(k)]
    terms = zs + [zs[i] * zs[j] for i, j in itertools.combinations_with_replacement(range(k), 2)]
    return fit_by_line(z, terms, F.col("_y")).join(moments, "line")


def polynomial_fit(rows: DataFrame, features: list[str]) -> DataFrame:
    """Per-line least squares on standardised features and all their degree-two products."""
    n_terms = 1 + len(features) + len(features) * (len(features) + 1) // 2
    return _polynomial(rows, features).select("line", "n_rows", F.lit(n_terms).cast("int").alias("n_terms"), "mse")


def polynomial_model(rows: DataFrame, features: list[str]) -> DataFrame:
    """The polynomial fit as a model on plain features: (line, n_rows, features, coefficients, intercept).

    The standardisation is multiplied out, so that the model needs nothing but
    its coefficients; a product of two features is named ``a*b``.
    """
    k = len(features)
    fitted = [F.get("coefficients", F.lit(i)) for i in range(k + k * (k + 1) // 2)]
    scale = [F.when(F.col(f"_s{i}") > 0, 1 / F.col(f"_s{i}")).otherwise(F.lit(0.0)) for i in range(k)]
    shift = [-F.col(f"_m{i}") * scale[i] for i in range(k)]
    intercept, plain = F.col("intercept"), [fitted[i] * scale[i] for i in range(k)]
    for i in range(k):
        intercept = intercept + fitted[i] * shift[i]
    names, products = list(features), []
    for c, (i, j) in zip(fitted[k:], itertools.combinations_with_replacement(range(k), 2), strict=True):
        intercept = intercept + c * shift[i] * shift[j]
        plain[i] = plain[i] + c * scale[i] * shift[j]
        plain[j] = plain[j] + c * shift[i] * scale[j]
        products.append(c * scale[i] * scale[j])
        names.append(f"{features[i]}*{features[j]}")
    return _polynomial(rows, features).select(
        "line", "n_rows", F.array(*map(F.lit, names)).alias("features"), F.array(*plain, *products).alias("coefficients"), intercept.alias("intercept")
    )


#: Kinds of model that compete for a line, in the order that settles ties.
CANDIDATES = ("linear", "polynomial", "label_threshold", "last_delay_threshold")


def compare_candidates(rows: DataFrame, features: list[str], threshold: int = 600, seed: int = 42) -> DataFrame:
    """Per line, each kind of model fitted on the training side and scored on all test rows.

    Threshold models only learn from rows whose label, or last observed delay,
    reaches ``threshold``.  ``chosen`` marks the line's smallest mean absolute
    error; a kind without training rows has no model and no error.
    """
    sides = assign_sides(rows, seed)
    train, test = sides.where("side = 'train'"), sides.where("side = 'test'")
    names = F.array(*map(F.lit, features))

    def linear(part: DataFrame) -> DataFrame:
        return linear_fit(part, features).select("line", "n_rows", names.alias("features"), "coefficients", "intercept")

    fits = [linear(train), polynomial_model(train, features), linear(train.where(F.col("label") >= threshold)),
            linear(train.where(F.col("last_observed_delay") >= threshold))]
    models = reduce(DataFrame.unionByName, [f.withColumn("rank", F.lit(i)) for i, f in enumerate(fits)]).withColumnRenamed("n_rows", "n_train").checkpoint()
    error = F.abs(F.col("label") - predict_column([f for f in NUMERIC_FEATURES if f in rows.columns]))
    scores = test.join(models, "line").groupBy("line", "rank").agg(
        F.avg(error).alias("mae"), F.avg(F.when(F.col("label") >= threshold, error)).alias("late_mae")
    )
    lines = sides.groupBy("line").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("side") == "test").alias("n_test"),
        F.avg(F.when(F.col("side") == "test", F.abs(F.col("label") - F.col("naive_pred")))).alias("naive_mae"),
        F.min("service_date").alias("first_day"), F.max("service_date").alias("last_day"),
    )
    each = lines.select("*", F.posexplode(F.array(*map(F.lit, CANDIDATES))).alias("rank", "candidate"))
    scored = each.join(models, ["line", "rank"], "left").join(scores, ["line", "rank"], "left")
    best = F.row_number().over(Window.partitionBy("line").orderBy(F.col("mae").asc_nulls_last(), "rank"))
    return scored.withColumn("n_train", F.coalesce("n_train", F.lit(0)).cast("bigint")).withColumn(
        "chosen", (best == 1) & F.col("mae").isNotNull()
    )


def latest_models(predictors: DataFrame, library_version: str | None = None) -> DataFrame:
    """Newest predictor per line (latest created_ts, ties to the highest model_id)."""
    p = predictors if library_version is None else predictors.where(F.col("library_version") == library_version)
    rest = ["features", "coefficients", "intercept", "library_version", "delay_threshold", "model_path"]
    best = p.groupBy("line").agg(F.max(F.struct("created_ts", "model_id", *rest)).alias("_m"))
    return best.select("line", "_m.model_id", "_m.created_ts", *[f"_m.{c}" for c in rest])


def predict_column(available: list[str]) -> Column:
    """intercept + sum(coefficients[i] * value of features[i]); null if any named feature is null or unknown.

    ``a*b`` names the product of two features.
    """
    fmap = F.create_map(*itertools.chain.from_iterable((F.lit(f), feature_value(f)) for f in available))

    def value(name: Column) -> Column:
        factors = F.aggregate(F.split(name, "[*]"), F.lit(1.0), lambda product, f: product * F.try_element_at(fmap, f))
        return F.when(F.contains(name, F.lit("*")), factors).otherwise(F.try_element_at(fmap, name))

    terms = F.zip_with("features", "coefficients", lambda f, c: c * value(f))
    return F.aggregate(terms, F.col("intercept"), lambda acc, t: acc + t)


def apply_latest_model(rows: DataFrame, predictors: DataFrame, library_version: str | None = None) -> DataFrame:
    """Attach model_id and predicted_delay from the latest model of each row's line.

    The latest-model table has one row per line, so it is broadcast.
    """
    models = latest_models(predictors, library_version).select(
        "line", "model_id", "features", "coefficients", "intercept", "delay_threshold"
    )
    available = [f for f in NUMERIC_FEATURES if f in rows.columns]
    out = rows.join(F.broadcast(models), "line", "left")
    return out.withColumn("predicted_delay", predict_column(available)).drop("features", "coefficients", "intercept")


def score_frame(scored: DataFrame, keys: list) -> DataFrame:
    """Model and naive error metrics per group of ``keys``."""
    err = F.col("label") - F.col("predicted_delay")
    nerr = F.col("label") - F.col("naive_pred")
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"),
        F.var_pop("label").alias("_vy"),
        F.var_pop(err).alias("_ve"),
        F.avg(F.abs(nerr)).alias("naive_mae"),
        F.avg(nerr * nerr).alias("naive_mse"),
    ).select(
        *keys, "n", "mae", "mse",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_vy") * F.col("n"))).alias("r2"),
        (F.lit(1.0) - F.try_divide(F.col("_ve"), F.col("_vy"))).alias("explained_variance"),
        "naive_mae", "naive_mse",
    )


def model_scores(rows: DataFrame, predictors: DataFrame) -> DataFrame:
    """Per line's latest model: scores overall and on each side of its delay threshold."""
    scored = apply_latest_model(rows, predictors).where(F.col("predicted_delay").isNotNull())
    th = F.col("delay_threshold")
    seg = scored.select(
        "*",
        F.explode(
            F.when(th.isNull(), F.array(F.lit("all"))).otherwise(
                F.array(F.lit("all"), F.when(F.col("label") < th, F.lit("below")).otherwise(F.lit("above")))
            )
        ).alias("segment"),
    )
    return score_frame(seg, ["line", "segment"])


def error_breakdown(scored: DataFrame) -> DataFrame:
    """Model absolute errors by horizon, label, last delay, rolling count, mission x horizon, line, line x horizon."""
    s = scored.where(F.col("predicted_delay").isNotNull()).withColumn(
        "_err", F.col("predicted_delay") - F.col("label")
    )
    levels = {
        "horizon": (F.col("sequence_diff"), None),
        "label": (F.col("label"), None),
        "last_delay": (F.col("last_observed_delay"), None),
        "rolling": (F.col("rolling_trips"), None),
        "mission_horizon": (F.col("mission"), F.col("sequence_diff")),
        "line": (F.col("line"), None),
        "line_horizon": (F.col("line"), F.col("sequence_diff")),
    }
    # One row per (level, row): a generator, not a self-union of scans.
    entries = F.array(*[
        F.struct(F.lit(name).alias("level"), v1.cast("string").alias("value1"),
                 (v2.cast("string") if v2 is not None else F.lit(None).cast("string")).alias("value2"))
        for name, (v1, v2) in levels.items()
    ])
    x = s.select("_err", "naive_abs_error", F.explode(entries).alias("_l")).select("_l.*", "_err", "naive_abs_error")
    return x.groupBy("level", "value1", "value2").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("_err")).alias("mae"),
        F.avg(F.col("_err") * F.col("_err")).alias("mse"),
        F.avg("naive_abs_error").alias("naive_mae"),
    )


def naive_error_breakdown(rows: DataFrame) -> DataFrame:
    """Naive forecast errors by stop, horizon, mission, line and overall."""
    entries = F.array(
        F.struct(F.lit("stop").alias("level"), F.col("stop_id").cast("string").alias("value")),
        F.struct(F.lit("horizon").alias("level"), F.col("sequence_diff").cast("string").alias("value")),
        F.struct(F.lit("mission").alias("level"), F.col("mission").cast("string").alias("value")),
        F.struct(F.lit("line").alias("level"), F.col("line").cast("string").alias("value")),
        F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("value")),
    )
    x = rows.select("naive_abs_error", "naive_sq_error", F.explode(entries).alias("_l")).select(
        "_l.*", "naive_abs_error", "naive_sq_error"
    )
    return x.groupBy("level", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("naive_abs_error").alias("mae"),
        F.avg("naive_sq_error").alias("mse"),
    )
