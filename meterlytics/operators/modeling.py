"""The elastic-net demand model: model frame, split, fit, weights, scoring, metrics.

The pooled model is an MLlib linear regression. With five features MLlib's normal-equation solver needs one
distributed pass to build a 5 x 5 Gram matrix and solves on the driver.

Per-meter models use the same objective but no per-group training loop: one
hash aggregation computes each meter's means, variances and covariances
(mergeable moments, combined map-side, so a meter with a large share of the
rows costs one partial buffer per task), and a small vectorised helper runs
coordinate descent on each meter's 5 x 5 moment matrix.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlytics import settings

log = logging.getLogger(__name__)

FEATURES = settings.FEATURES
TARGET = settings.TARGET
SPLIT_BUCKETS = 10_000
INPUTS = "inputs"


def model_frame(featured: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET,
                keep: Sequence[str] = ()) -> DataFrame:
    """The features and the target (plus ``keep`` columns), dropping rows with a null or NaN in them."""
    cols = [*features, target]
    return featured.select(*keep, *cols).dropna(subset=cols)


def train_flag(key: Sequence[str] = settings.READING_KEY, seed: int = settings.SEED,
               train_fraction: float = settings.TRAIN_FRACTION) -> Column:
    """True for training rows: a seeded 64-bit hash of the reading key, bucketed.

    The split depends only on the key and the seed, never on partitioning or
    row order, so every run and every job over the same rows agree on it.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(SPLIT_BUCKETS))
    return bucket < F.lit(int(round(train_fraction * SPLIT_BUCKETS)))


def with_split(df: DataFrame, key: Sequence[str] = settings.READING_KEY, seed: int = settings.SEED,
               train_fraction: float = settings.TRAIN_FRACTION) -> DataFrame:
    return df.withColumn("is_train", train_flag(key, seed, train_fraction))


def split_sizes(split_frame: DataFrame) -> DataFrame:
    """model_rows, train_rows, test_rows of a frame with ``is_train``."""
    return split_frame.agg(
        F.count(F.lit(1)).alias("model_rows"),
        F.count_if(F.col("is_train")).alias("train_rows"),
        F.count_if(~F.col("is_train")).alias("test_rows"))


def scaling_stats(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """feature, mean, stddev (sample) of each feature on the training rows."""
    wide = train.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
                     *[F.stddev_samp(f).alias(f"s{i}") for i, f in enumerate(features)])
    triples = ", ".join(f"'{f}', CAST(m{i} AS DOUBLE), CAST(s{i} AS DOUBLE)" for i, f in enumerate(features))
    return wide.select(F.expr(f"stack({len(features)}, {triples}) AS (feature, mean, stddev)"))


def _inputs(features: Sequence[str]) -> Column:
    return array_to_vector(F.array(*[F.col(f).cast("double") for f in features])).alias(INPUTS)


def fit_demand_model(train: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET,
                     persist: bool = True, check_empty: bool = True, reg_param: float = settings.REG_PARAM,
                     elastic_net: float = settings.ELASTIC_NET) -> LinearRegressionModel:
    """Fit an elastic net on the training rows; an empty training frame is an error.

    The solver standardises the features itself, so the penalty treats them alike
    while the weights stay in raw units. With ``persist`` the frame is kept
    for the solver's passes and released after; pass False when the caller already
    persisted or stored it. ``check_empty`` can be turned off when the caller has
    counted the rows.
    """
    frame = train.select(_inputs(features), F.col(target).alias("label"))
    if persist:
        frame = frame.persist()
    try:
        if check_empty and frame.isEmpty():
            raise ValueError("the model frame has no rows to train on")
        return LinearRegression(featuresCol=INPUTS, regParam=reg_param, elasticNetParam=elastic_net,
                                maxIter=settings.MAX_ITER).fit(frame)
    finally:
        if persist:
            frame.unpersist()


def save_model(model: LinearRegressionModel, path: str) -> None:
    """Store the fitted model, replacing an earlier copy."""
    model.write().overwrite().save(path)


def load_model(path: str) -> LinearRegressionModel | None:
    """The stored model at ``path``, or None when nothing is stored there."""
    try:
        return LinearRegressionModel.load(path)
    except Exception as exc:  # a missing folder surfaces as a JVM error
        if "does not exist" in str(exc) or "PATH_NOT_FOUND" in str(exc) or "FileNotFound" in str(exc):
            return None
        raise


def raw_weights(model: LinearRegressionModel, features: Sequence[str] = FEATURES) -> list[tuple[str, float]]:
    """(feature, weight) in raw feature units, then ('intercept', value)."""
    return [*zip(features, map(float, model.coefficients)), ("intercept", float(model.intercept))]


def weights_frame(spark: SparkSession, weights: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame(weights, "feature string, weight double")


def score(model: LinearRegressionModel, df: DataFrame, keep: Sequence[str],
          features: Sequence[str] = FEATURES) -> DataFrame:
    """``keep`` columns plus the model's ``prediction``; runs entirely in the JVM."""
    return model.transform(df.select(*keep, _inputs(features))).select(*keep, "prediction")


def regression_metrics(pred: DataFrame, target: str = TARGET, prediction: str = "prediction",
                       by: Sequence[str] = ()) -> DataFrame:
    """test_rows, rmse, r2, mae (per group with ``by``); metrics are null without rows.

    r2 = 1 - SSE / SST around the mean of the target, null when SST is 0.
    """
    err = F.col(prediction) - F.col(target)
    aggs = [
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(err * err), F.nullif(F.var_pop(target), F.lit(0.0)))).alias("r2"),
        F.avg(F.abs(err)).alias("mae"),
    ]
    return pred.groupBy(*by).agg(*aggs) if by else pred.agg(*aggs)


def error_by_group(pred: DataFrame, by: Sequence[str], target: str = TARGET,
                   prediction: str = "prediction") -> DataFrame:
    """Per group: test_rows, mean_error (prediction - actual), rmse, mae."""
    err = F.col(prediction) - F.col(target)
    return pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg(err).alias("mean_error"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"))


def prediction_bounds(pred: DataFrame, target: str = TARGET, prediction: str = "prediction") -> DataFrame:
    """Ends of the identity line spanning both actual and predicted values."""
    return pred.agg(
        F.min(target).alias("min_actual"), F.max(target).alias("max_actual"),
        F.min(prediction).alias("min_predicted"), F.max(prediction).alias("max_predicted"),
    ).withColumns({
        "line_low": F.least("min_actual", "min_predicted"),
        "line_high": F.greatest("max_actual", "max_predicted"),
    })


def round_half_away(value: float | None, places: int, scale: int = 0) -> float | None:
    """Round ``value * 10**scale`` half away from zero on its exact binary value."""
    if value is None:
        return None
    exact = Decimal(value).scaleb(scale)
    return float(exact.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


# ---------------------------------------------------------------------------
# Per-group elastic net from moments.
# ---------------------------------------------------------------------------

def group_moments(train: DataFrame, by: Sequence[str], features: Sequence[str] = FEATURES,
                  target: str = TARGET) -> DataFrame:
    """Per group: row count, means, population variances and covariances.

    All are numerically stable, mergeable aggregates, so the whole step is one
    hash aggregation with map-side combining. Merged variances of a constant
    can differ from 0 by rounding, so a constant is told by its extremes.
    """
    def spread(c: str) -> Column:
        return F.when(F.min(c) < F.max(c), F.var_pop(c)).otherwise(0.0)

    f = list(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(target).alias("my"), spread(target).alias("vy")]
    for i, a in enumerate(f):
        aggs.append(F.avg(a).alias(f"m{i}"))
        aggs.append(spread(a).alias(f"v{i}"))
        aggs.append(F.covar_pop(a, target).alias(f"cy{i}"))
        for j in range(i + 1, len(f)):
            aggs.append(F.covar_pop(a, f[j]).alias(f"c{i}_{j}"))
    return train.groupBy(*by).agg(*aggs)


def _batch_solver():
    """Build the batch solver as a closure.

    Spark pickles a closure's code by value, so Python workers running
    ``fit_group_models`` need numpy and pandas but not this package.
    """

    def solve_elastic_net_batch(n_features: int, moments: pd.DataFrame, reg_param: float, elastic_net: float,
                                max_sweeps: int = 10_000, tol: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
        """Coordinate descent for many groups' standardised elastic nets at once.

        Minimises mean((y - mean(y) - z.b)^2) / 2 + l1 * sum|b| + l2 * sum(b^2) / (2 * sy)
        with z the features standardised by their population stddev, sy the
        target's population stddev, l1 = reg_param * elastic_net and
        l2 = reg_param * (1 - elastic_net). ``moments`` has one row per group with
        the columns of ``group_moments``. Every sweep updates all groups together
        with numpy. Returns raw-unit weights (groups x features) and intercepts;
        constant features, and every feature of a constant target, get weight 0.
        """
        p = n_features
        m = len(moments)
        var = np.column_stack([moments[f"v{i}"].to_numpy(dtype=float) for i in range(p)]) if m else np.zeros((0, p))
        sd = np.sqrt(np.clip(var, 0.0, None))
        mx = np.column_stack([moments[f"m{i}"].to_numpy(dtype=float) for i in range(p)]) if m else np.zeros((0, p))
        my = moments["my"].to_numpy(dtype=float) if m else np.zeros(0)
        sy = np.sqrt(np.clip(moments["vy"].to_numpy(dtype=float), 0.0, None)) if m else np.zeros(0)
        active = sd > 0
        safe_sd = np.where(active, sd, 1.0)
        corr = np.tile(np.eye(p), (m, 1, 1))
        for i in range(p):
            for j in range(i + 1, p):
                c = moments[f"c{i}_{j}"].to_numpy(dtype=float) / (safe_sd[:, i] * safe_sd[:, j])
                c = np.where(active[:, i] & active[:, j], c, 0.0)
                corr[:, i, j] = corr[:, j, i] = c
        r = np.column_stack([moments[f"cy{i}"].to_numpy(dtype=float) for i in range(p)]) / safe_sd if m else var
        r = np.where(active, r, 0.0)
        fit = active & (sy > 0)[:, None]
        l1 = reg_param * elastic_net
        denom = 1.0 + reg_param * (1.0 - elastic_net) / np.where(sy > 0, sy, 1.0)
        b = np.zeros((m, p))
        for _ in range(max_sweeps if m else 0):
            change = 0.0
            for j in range(p):
                g = r[:, j] - np.einsum("gk,gk->g", corr[:, j, :], b) + b[:, j]
                new = np.sign(g) * np.maximum(np.abs(g) - l1, 0.0) / denom
                new = np.where(fit[:, j], new, 0.0)
                change = max(change, float(np.max(np.abs(new - b[:, j]), initial=0.0)))
                b[:, j] = new
            if change < tol:
                break
        w = np.where(active, b / safe_sd, 0.0)
        return w, my - np.sum(w * mx, axis=1)

    return solve_elastic_net_batch


solve_elastic_net_batch = _batch_solver()


def solve_elastic_net(n_features: int, moments: pd.Series, reg_param: float, elastic_net: float,
                      max_sweeps: int = 10_000, tol: float = 1e-12) -> tuple[np.ndarray, float]:
    """``solve_elastic_net_batch`` for a single group's moments."""
    w, b0 = solve_elastic_net_batch(n_features, pd.DataFrame([moments]), reg_param, elastic_net, max_sweeps, tol)
    return w[0], float(b0[0])


def fit_group_models(train: DataFrame, by: Sequence[str], features: Sequence[str] = FEATURES,
                     target: str = TARGET, reg_param: float = settings.REG_PARAM,
                     elastic_net: float = settings.ELASTIC_NET, min_rows: int = 2) -> DataFrame:
    """One elastic-net model per group: ``by`` columns, feature, weight (raw units, plus 'intercept').

    Groups with fewer than ``min_rows`` training rows get no rows.
    """
    by = list(by)
    f = list(features)
    moments = group_moments(train, by, f, target).where(F.col("n") >= min_rows)
    schema = T.StructType([*[moments.schema[c] for c in by],
                           T.StructField("feature", T.StringType()), T.StructField("weight", T.DoubleType())])

    names = [*f, "intercept"]

    def solve(batches):
        for pdf in batches:
            w, b0 = solve_elastic_net_batch(len(f), pdf, reg_param, elastic_net)
            weights = np.column_stack([w, b0]) if len(pdf) else np.zeros((0, len(names)))
            out = pdf[by].loc[pdf.index.repeat(len(names))].reset_index(drop=True)
            out["feature"] = names * len(pdf)
            out["weight"] = weights.reshape(-1)
            yield out

    return moments.mapInPandas(solve, schema)


def merge_moments(groups: pd.DataFrame, features: int) -> pd.DataFrame:
    """Moments of the union of groups, in one row, from rows of ``group_moments``."""
    names = [*(f"m{i}" for i in range(features)), "my"]
    weight = groups["n"].to_numpy(float)
    means = groups[names].to_numpy(float)
    mean = weight @ means / weight.sum()
    apart = means - mean
    # Means of a constant differ by rounding alone, which must not count as variance.
    apart[np.abs(apart) < 1e-12 * np.abs(mean)] = 0
    merged = {"n": int(weight.sum()), **dict(zip(names, mean, strict=True))}

    def joint(column: str, i: int, j: int) -> float:
        return float(weight @ (groups[column].to_numpy(float) + apart[:, i] * apart[:, j]) / weight.sum())

    merged["vy"] = joint("vy", features, features)
    for i in range(features):
        merged[f"v{i}"], merged[f"cy{i}"] = joint(f"v{i}", i, i), joint(f"cy{i}", i, features)
        merged |= {f"c{i}_{j}": joint(f"c{i}_{j}", i, j) for j in range(i + 1, features)}
    return pd.DataFrame([merged])


def forward_tests(rows: DataFrame, settings_tried: Sequence[tuple[float, float]], features: Sequence[str] = FEATURES,
                  target: str = TARGET) -> pd.DataFrame:
    """Test elastic nets forward in time: for each setting (reg_param, elastic_net) and year, the error of the
    model fitted on all earlier years.

    Two passes over ``rows`` in all, whatever the number of settings and years. The first computes each year's
    moments, which add up to those of every training span; the second scores every row with the models of its
    year. Only a few numbers per year reach the driver. Years that have none before them are not tested.
    """
    p = len(features)
    years = group_moments(rows, ["period"], features, target).toPandas().sort_values("period", ignore_index=True)
    models, sizes = [], {}
    for i in range(1, len(years)):
        span, year = merge_moments(years[:i], p), int(years["period"][i])
        sizes[year] = int(span["n"][0])
        for reg_param, elastic_net in settings_tried:
            weights, intercept = solve_elastic_net_batch(p, span, reg_param, elastic_net)
            models.append((year, [*map(float, weights[0]), float(intercept[0])]))
    if not models:
        return pd.DataFrame(columns=["reg_param", "elastic_net", "year", "train_rows", "test_rows", "rmse", "mae"])
    of_year: dict[int, list[list[float]]] = {}
    for year, weights in models:
        of_year.setdefault(year, []).append(weights)
    table = rows.sparkSession.createDataFrame(list(of_year.items()), "period int, models array<array<double>>")
    errors = []
    for i in range(len(settings_tried)):
        own = F.get("models", F.lit(i))
        error = F.get(own, F.lit(p)) - F.col(target)
        for j, name in enumerate(features):
            error = error + F.get(own, F.lit(j)) * F.col(name)
        errors += [F.sqrt(F.avg(error * error)).alias(f"rmse{i}"), F.avg(F.abs(error)).alias(f"mae{i}")]
    found = rows.join(F.broadcast(table), "period").groupBy("period").agg(F.count(F.lit(1)).alias("n"), *errors).collect()
    return pd.DataFrame([(*tried, r["period"], sizes[r["period"]], r["n"], r[f"rmse{i}"], r[f"mae{i}"])
                         for r in found for i, tried in enumerate(settings_tried)],
                        columns=["reg_param", "elastic_net", "year", "train_rows", "test_rows", "rmse", "mae"])


def predicted_by_group(rows: DataFrame, weights: DataFrame, by: Sequence[str],
                       features: Sequence[str] = FEATURES) -> DataFrame:
    """``rows`` with the ``prediction`` of their group's model, from a table of weights as ``fit_group_models`` returns it."""
    own = weights.groupBy(*by).agg(*[F.max(F.when(F.col("feature") == f, F.col("weight"))).alias(f"w_{f}")
                                     for f in [*features, "intercept"]])
    prediction = F.col("w_intercept")
    for f in features:
        prediction = prediction + F.col(f"w_{f}") * F.col(f)
    return rows.join(own, list(by)).select(*rows.columns, prediction.alias("prediction"))
