"""Fixed-effects regressions on the complete-case panel.

All of them explain unemployment (y), two by real GDP growth (x) alone. Sums run as
Spark aggregations; only small matrices (one row and column per calendar year)
reach the driver, where a few lines of numpy finish the least-squares solve.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add, and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.session import shared_dir

Y_COLUMN = "UNEMPLOYMENT_RATE"
X_COLUMN = "GDP_GROWTH_REAL"
REGRESSORS = ("GDP_GROWTH_REAL", "CPI_YOY", "RATE")

WITHIN_SCHEMA = "n_obs bigint, n_countries bigint, slope double, r2_within double"
TWO_WAY_SCHEMA = "n_obs bigint, n_countries bigint, n_years bigint, slope double"
REGRESSION_SCHEMA = ("regressor string, coefficient double, std_error double, "
                     "n_obs bigint, n_countries bigint, n_years bigint")

# Relative size under which an eigenvalue counts as zero.
_SINGULAR = 1e-10

# Share of a regressor's sum of squares below which what the effects leave of it
# is rounding residue: the effects explain it and its slope is undefined.
_EXPLAINED = 1e-20


def _finite(name: str) -> F.Column:
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


# Share of a sum of squares below which the rest after demeaning counts as zero.
_RESIDUE = 1e-24


def regression_rows(complete: DataFrame, y: str = Y_COLUMN, x: str = X_COLUMN) -> DataFrame:
    """``country, year, x, y`` for complete-case rows where both are finite."""
    return complete.where(_finite(y) & _finite(x)).select(
        "country", "year", F.col(x).alias("x"), F.col(y).alias("y"))


def _country_demeaned(rows: DataFrame) -> DataFrame:
    # A country has one row per year, so the window groups are small.
    w = Window.partitionBy("country")
    return rows.select(
        "country", "year", "x", "y",
        (F.col("x") - F.avg("x").over(w)).alias("dx"),
        (F.col("y") - F.avg("y").over(w)).alias("dy"),
    )


def within_estimator(complete: DataFrame) -> DataFrame:
    """Slope of y on x after removing country means, and the within R²."""
    d = _country_demeaned(regression_rows(complete))
    sums = d.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_obs"),
        F.count_distinct("country").cast("bigint").alias("n_countries"),
        F.sum(F.col("dx") * F.col("dy")).alias("sxy"),
        F.sum(F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("dy") * F.col("dy")).alias("syy"),
        F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("y") * F.col("y")).alias("yy"),
    )
    # A variable that is constant within every country leaves only rounding residue.
    slope = F.when(F.col("sxx") > _RESIDUE * F.col("xx"), F.col("sxy") / F.col("sxx"))
    rss = F.col("syy") - slope * F.col("sxy")
    r2 = F.when((F.col("syy") > _RESIDUE * F.col("yy")) & slope.isNotNull(), F.lit(1.0) - rss / F.col("syy"))
    return sums.select("n_obs", "n_countries", slope.alias("slope"), r2.alias("r2_within"))


def _shared_years(years: list[int]):
    """A ``mapInPandas`` function summing, per partition, m m' / n over the
    countries it holds (m: the 0/1 vector of a country's years). Only pairs of
    years that some country has together give a row."""
    index = {y: i for i, y in enumerate(years)}
    k = len(years)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((k, k))
        for pdf in batches:
            for ys in pdf["years"]:
                idx = np.fromiter((index[int(v)] for v in ys), dtype=np.int64)
                acc[np.ix_(idx, idx)] += 1.0 / len(idx)
        cells = np.flatnonzero(acc)
        yield pd.DataFrame({"cell": cells, "v": acc.ravel()[cells]})

    return run


def _without_effects(rows: DataFrame, variables: Sequence[str]) -> DataFrame:
    """``rows`` with country and year effects removed from ``variables``, exact
    on an unbalanced panel.

    Country effects go by demeaning. The year dummies, demeaned the same way,
    leave normal equations with one row and column per calendar year: per-year
    sums and, over countries, the sum of m m' / n. The solved year effects are
    subtracted in Spark and the rest is demeaned again. ``rows`` should be
    materialised, since it is read several times.
    """
    # A country has one row per year, so the window groups are small.
    country = Window.partitionBy("country")
    demeaned = rows.select("year", *[(F.col(v) - F.avg(v).over(country)).alias(v) for v in variables])
    per_year = demeaned.groupBy("year").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(v) for v in variables]).orderBy("year").collect()
    years = [int(r["year"]) for r in per_year]
    cells = (
        rows.groupBy("country").agg(F.collect_list("year").alias("years"))
        .mapInPandas(_shared_years(years), "cell bigint, v double")
        .groupBy("cell").agg(F.sum("v").alias("v")).collect()
    )
    shared = np.zeros(len(years) ** 2)
    for r in cells:
        shared[int(r["cell"])] = r["v"]
    normal = np.diag([float(r["_n"]) for r in per_year]) - shared.reshape(len(years), len(years))
    sums = np.array([[float(r[v]) for v in variables] for r in per_year]).reshape(len(years), len(variables))
    effects = np.linalg.pinv(normal, rcond=_SINGULAR, hermitian=True) @ sums if years else sums
    schema = "_year bigint, " + ", ".join(f"_{v} double" for v in variables)
    table = rows.sparkSession.createDataFrame([(y, *map(float, e)) for y, e in zip(years, effects)], schema)
    rest = rows.join(table, F.col("year") == F.col("_year")).select(
        "country", "year", *[(F.col(v) - F.col(f"_{v}")).alias(v) for v in variables])
    return rest.select("country", "year", *[(F.col(v) - F.avg(v).over(country)).alias(v) for v in variables])


def _materialised(rows: DataFrame) -> DataFrame:
    """``rows`` written once to the shared checkpoint folder, so that the panel
    behind them is built once however often they are read."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _sizes(rows: DataFrame, variables: Sequence[str]):
    """Rows, countries, years and each variable's sum of squares."""
    return rows.agg(
        F.count(F.lit(1)).alias("n_obs"), F.count_distinct("country").alias("n_countries"),
        F.count_distinct("year").alias("n_years"),
        *[F.coalesce(F.sum(F.col(v) * F.col(v)), F.lit(0.0)).alias(v) for v in variables]).first()


def _cross_products(rows: DataFrame, variables: Sequence[str]) -> np.ndarray:
    """The matrix of sums of products of ``variables``."""
    k = len(variables)
    sums = rows.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a in variables for b in variables]).first()
    return np.array(sums, dtype=float).reshape(k, k)


def _solvable(products: np.ndarray, squares: np.ndarray) -> bool:
    """Whether no regressor is explained by the effects (almost nothing of its
    sum of squares is left) or by the other regressors."""
    left = np.diag(products)
    if not (left > _EXPLAINED * squares).all():
        return False
    scale = np.sqrt(left)
    return bool(np.linalg.eigvalsh(products / np.outer(scale, scale))[0] > _SINGULAR)


def two_way_fixed_effects(complete: DataFrame) -> DataFrame:
    """Slope of y on x with country and year fixed effects, exact on an
    unbalanced panel; null when the effects explain x completely."""
    rows = _materialised(regression_rows(complete))
    n = _sizes(rows, ["x"])
    products = _cross_products(_without_effects(rows, ["x", "y"]), ["x", "y"])
    slope = float(products[0, 1] / products[0, 0]) if _solvable(products[:1, :1], np.array([n["x"]])) else None
    return complete.sparkSession.createDataFrame(
        [(n["n_obs"], n["n_countries"], n["n_years"], slope)], TWO_WAY_SCHEMA)


def panel_regression(complete: DataFrame, y: str = Y_COLUMN, regressors: Sequence[str] = REGRESSORS) -> DataFrame:
    """``y`` on several regressors with country and year fixed effects, over the
    rows whose indicators are all finite.

    Standard errors are clustered by country, without small-sample correction,
    so they allow for errors that persist within a country. One row per
    regressor; coefficients and errors are null in all of them when one
    regressor depends linearly on the others and the effects.
    """
    regressors = list(regressors)
    finite = complete.where(reduce(and_, [_finite(c) for c in [y, *regressors]]))
    rows = _materialised(finite.select("country", "year", y, *regressors))
    n = _sizes(rows, regressors)
    rest = _without_effects(rows, [y, *regressors])
    products = _cross_products(rest, [*regressors, y])
    xx, xy = products[:-1, :-1], products[:-1, -1]
    found = [(None, None)] * len(regressors)
    if _solvable(xx, np.array([n[c] for c in regressors])):
        inverse = np.linalg.inv(xx)
        slopes = inverse @ xy
        error = F.col(y) - reduce(add, [F.lit(float(b)) * F.col(c) for b, c in zip(slopes, regressors)])
        scores = rest.groupBy("country").agg(*[F.sum(F.col(c) * error).alias(c) for c in regressors])
        variances = np.diag(inverse @ _cross_products(scores, regressors) @ inverse)
        found = [(float(b), float(np.sqrt(max(v, 0.0)))) for b, v in zip(slopes, variances)]
    return complete.sparkSession.createDataFrame(
        [(c, *f, n["n_obs"], n["n_countries"], n["n_years"]) for c, f in zip(regressors, found)], REGRESSION_SCHEMA)
