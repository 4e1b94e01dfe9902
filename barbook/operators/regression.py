"""Degree-2 polynomial least-squares regression of the day's lowest end price.

Features, in order: opening_price_eur, minimum_price_eur, maximum_price_eur,
daily_traded_volume and StartPrice_eur (``x0 … x4``); label EndPrice_eur. The
model is least squares with an intercept and no penalty over the five features
and their 15 squares and pairwise products. The features come from the same
day as the label, so the fit describes a day, it does not forecast one.

Fitting is distributed and exact:

1. One aggregate gives each feature's mean and standard deviation over the
   training rows. Standardising first keeps the expanded design well
   conditioned (the price features are nearly collinear) and spans the same
   set of degree-2 polynomials.
2. Every partition reduces its rows ``[1, terms, label]`` to the 22 x 22
   triangular factor ``R`` of a QR decomposition (``mapInPandas``, NumPy).
3. The driver stacks the per-partition factors (one per partition, never a
   row of data), takes one more QR and solves the small triangular system;
   ``lstsq`` returns the minimum-norm solution when the rows do not determine
   the fit.

The fitted model is 31 numbers. Predictions are ordinary column expressions,
so scoring any table stays inside Spark's generated code.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barbook.operators.positions import split_size

FEATURES = [
    "opening_price_eur",
    "minimum_price_eur",
    "maximum_price_eur",
    "daily_traded_volume",
    "StartPrice_eur",
]
LABEL = "EndPrice_eur"
# The standard what-if feature row: open, low, high, volume, lowest start price.
WHAT_IF = {
    "opening_price_eur": 50.0,
    "minimum_price_eur": 40.0,
    "maximum_price_eur": 60.0,
    "daily_traded_volume": 10000,
    "StartPrice_eur": 45.0,
}
TEST_SHARE = 0.3
SEED = 42


def term_pairs(k: int = len(FEATURES)) -> list[tuple[int, int]]:
    """Index pairs ``(i, j)``, ``i <= j``, of the degree-2 product terms."""
    return list(combinations_with_replacement(range(k), 2))


def feature_label_projection(report: DataFrame) -> DataFrame:
    """The regression's five features and its label, keyed by ISIN and datetime."""
    return report.select("ISIN", "datetime", *FEATURES, LABEL)


def polynomial_features(report: DataFrame, keys: tuple[str, ...] = ("ISIN", "datetime")) -> DataFrame:
    """The five raw features as ``x0 … x4``, their 15 products and the label."""
    xs = [F.col(f).cast("double") for f in FEATURES]
    return report.select(
        *keys,
        *[x.alias(f"x{i}") for i, x in enumerate(xs)],
        *[(xs[i] * xs[j]).alias(f"x{i}x{j}") for i, j in term_pairs()],
        F.col(LABEL).cast("double").alias("label"),
    )


def _r_factors(batches):
    """Per partition: the triangular factor of all its design rows."""
    r = None
    for pdf in batches:
        block = pdf.to_numpy(dtype=np.float64)
        if block.size == 0:
            continue
        if r is not None:
            block = np.vstack([r, block])
        r = np.linalg.qr(block, mode="r")
    if r is not None:
        yield pd.DataFrame({"rows": [r.shape[0]], "cols": [r.shape[1]], "r": [r.ravel().tolist()]})


@dataclass
class PolynomialModel:
    """A fitted degree-2 model over standardised features."""

    means: list[float]
    scales: list[float]
    coefficients: list[float]
    n_train: int

    def _standardised(self) -> list[Column]:
        return [
            (F.col(f).cast("double") - F.lit(m)) / F.lit(s)
            for f, m, s in zip(FEATURES, self.means, self.scales)
        ]

    def design(self) -> list[Column]:
        """The intercept and the 20 terms over standardised features."""
        z = self._standardised()
        return [F.lit(1.0)] + z + [z[i] * z[j] for i, j in term_pairs()]

    def prediction(self) -> Column:
        """The model's value as a column expression (NULL if a feature is NULL)."""
        total = F.lit(0.0)
        for coef, term in zip(self.coefficients, self.design()):
            total = total + F.lit(float(coef)) * term
        return total

    def raw_coefficients(self) -> dict[str, float]:
        """Intercept and the 20 coefficients in the raw features' units."""
        k = len(FEATURES)
        m, s = np.array(self.means), np.array(self.scales)
        b0, lin, quad = self.coefficients[0], self.coefficients[1 : k + 1], self.coefficients[k + 1 :]
        const = b0
        linear = np.zeros(k)
        square = {}
        for c, i in zip(lin, range(k)):
            linear[i] += c / s[i]
            const -= c * m[i] / s[i]
        for c, (i, j) in zip(quad, term_pairs(k)):
            w = c / (s[i] * s[j])
            square[(i, j)] = square.get((i, j), 0.0) + w
            linear[i] -= w * m[j]
            linear[j] -= w * m[i]
            const += w * m[i] * m[j]
        out = {"intercept": float(const)}
        out.update({f"x{i}": float(linear[i]) for i in range(k)})
        out.update({f"x{i}x{j}": float(square[(i, j)]) for i, j in term_pairs(k)})
        return out


def _feature_scales(train: DataFrame) -> PolynomialModel:
    """A model without coefficients: row count, means and scales of the features."""
    stats = train.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(FEATURES)],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(FEATURES)],
    ).first()
    n = int(stats["n"])
    if n == 0:
        raise ValueError("no training rows to fit the regression on")
    means = [float(stats[f"m{i}"]) for i in range(len(FEATURES))]
    scales = [float(stats[f"s{i}"]) if stats[f"s{i}"] else 1.0 for i in range(len(FEATURES))]
    return PolynomialModel(means, scales, [], n)


def _coefficients(r: np.ndarray) -> list[float]:
    """The least-squares coefficients that a triangular factor of ``[design, label]`` gives."""
    p = r.shape[1] - 1
    r_xx = np.zeros((p, p))
    r_xy = np.zeros(p)
    rows = min(r.shape[0], p)
    r_xx[:rows] = r[:rows, :p]
    r_xy[:rows] = r[:rows, p]
    coef, *_ = np.linalg.lstsq(r_xx, r_xy, rcond=None)
    return [float(c) for c in coef]


def fit(train: DataFrame) -> PolynomialModel:
    """Least-squares fit over the training rows of a report (see module docs)."""
    model = _feature_scales(train)
    cols = [c.alias(f"d{i}") for i, c in enumerate(model.design())]
    design = train.select(*cols, F.col(LABEL).cast("double").alias("y"))
    factors = design.mapInPandas(_r_factors, "rows int, cols int, r array<double>").collect()
    stacked = np.vstack([np.array(f["r"]).reshape(f["rows"], f["cols"]) for f in factors])
    model.coefficients = _coefficients(np.linalg.qr(stacked, mode="r"))
    return model


def _dated_factors(batches):
    """Per partition: for each date, the row count and triangular factor of its design rows."""
    held = {}
    for pdf in batches:
        for day, rows in pdf.groupby("day"):
            n, r = held.get(day, (0, np.zeros((0, pdf.shape[1] - 1))))
            block = np.vstack([r, rows.drop(columns="day").to_numpy(dtype=np.float64)])
            held[day] = (n + len(rows), np.linalg.qr(block, mode="r"))
    if held:
        factors = [r.ravel().tolist() for _, r in held.values()]
        yield pd.DataFrame({"day": list(held), "n": [n for n, _ in held.values()], "r": factors})


def _joined_factor(parts: pd.DataFrame) -> pd.DataFrame:
    """One date's partial factors made into one."""
    width = len(term_pairs()) + len(FEATURES) + 2
    r = np.linalg.qr(np.vstack([np.reshape(p, (-1, width)) for p in parts["r"]]), mode="r")
    return pd.DataFrame({"day": parts["day"][:1], "n": [parts["n"].sum()], "r": [r.ravel().tolist()]})


def backtest(report: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Predictions of each later report date by a model fitted on all earlier dates.

    The first ``ceil(train_share * m)`` of the report's ``m`` dates only train; for every
    later one the model is fitted anew. The rows are read once for all fits: each date is
    reduced to its own triangular factor (22 x 22 numbers), and a fit needs only the
    factors of the dates before it, which are added one by one. Features are standardised
    by the first training dates, so no later row changes an earlier fit. Too few dates
    give no rows. Columns: ISIN, datetime, n_train, EndPrice_eur, prediction."""
    spark = report.sparkSession
    dated = report.withColumn("day", F.to_date("datetime"))
    # Dates, their factors and their models are bounded by the calendar.
    days = sorted(r[0] for r in dated.select("day").distinct().collect())
    first_test = split_size(len(days), train_share)
    models = []
    if first_test < len(days):
        scales = _feature_scales(dated.where(F.col("day") < days[first_test]))
        cols = [c.alias(f"d{i}") for i, c in enumerate(scales.design())]
        design = dated.where(F.col("day") < days[-1]).select("day", *cols, F.col(LABEL).cast("double").alias("y"))
        partial = design.mapInPandas(_dated_factors, "day date, n long, r array<double>")
        factors = {f["day"]: f for f in partial.groupBy("day").applyInPandas(_joined_factor, partial.schema).collect()}
        n, r = 0, np.zeros((0, len(cols) + 1))
        for i, day in enumerate(days):
            if i >= first_test:
                models.append((day, n, _coefficients(r)))
            if day in factors:
                n += factors[day]["n"]
                r = np.linalg.qr(np.vstack([r, np.reshape(factors[day]["r"], (-1, len(cols) + 1))]), mode="r")
    fitted = spark.createDataFrame(models, "day date, n_train long, coefficients array<double>")
    prediction = F.lit(None).cast("double")
    if models:
        prediction = sum((F.col("coefficients")[i] * term for i, term in enumerate(scales.design())), F.lit(0.0))
    return dated.join(fitted, "day").select("ISIN", "datetime", "n_train", LABEL, prediction.alias("prediction"))


def r2_by_date(scored: DataFrame) -> DataFrame:
    """(report_date, n, r2) for each date of ``datetime``, and over all dates with a null date."""
    err = F.col(LABEL) - F.col("prediction")
    sums = scored.rollup(F.to_date("datetime").alias("report_date")).agg(
        F.count("*").alias("n"), F.sum(err * err).alias("sse"), F.var_pop(LABEL).alias("var_y")
    )
    sst = F.col("var_y") * F.col("n")
    return sums.select("report_date", "n", F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"))


def score(model: PolynomialModel, df: DataFrame, name: str = "prediction") -> DataFrame:
    """``df`` with the model's prediction added."""
    return df.withColumn(name, model.prediction())


def r2(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: ``n`` and ``r2 = 1 - SSE / SST`` (NULL when all labels are equal)."""
    err = F.col(label) - F.col(prediction)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.var_pop(F.col(label)).alias("var_y"),
    )
    sst = F.col("var_y") * F.col("n")
    return agg.select(F.col("n").cast("bigint").alias("n"), F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"))


def feature_label_bins(report: DataFrame, width: float = 1.0) -> DataFrame:
    """Count report rows per (floor(min price / w), floor(label / w)) cell."""
    return (
        report.select(
            F.floor(F.col("minimum_price_eur") / F.lit(width)).cast("bigint").alias("x_bin"),
            F.floor(F.col(LABEL) / F.lit(width)).cast("bigint").alias("y_bin"),
        )
        .groupBy("x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
