"""Table-level statistics: deduplication, quantiles, histograms, densities, correlations.

Most are one or two aggregations over the whole table; quantiles are exact and
count in ranges of values. Only scalar bounds ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tarmac.functions.text import null_if_sentinel
from tarmac.operators.quantiles import grouped_quantiles
from tarmac.session import written_stage

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


# ---------------------------------------------------------------- rows per key

def dedupe_by_key(df: DataFrame, key: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in ``order`` (Catalyst plans a per-key group limit)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_row_per_key(df: DataFrame, key: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    return dedupe_by_key(df, key, order)


def duplicate_key_audit(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once, with their row count and number of distinct row versions."""
    counts = df.groupBy(key).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
    versions = df.distinct().groupBy(key).agg(F.count("*").alias("distinct_rows"))
    return counts.join(versions, key, "inner")


# ---------------------------------------------------------------- numeric columns

def numeric_columns(df: DataFrame, booleans: bool = True) -> list[str]:
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, NUMERIC_TYPES) or (booleans and isinstance(f.dataType, T.BooleanType)):
            out.append(f.name)
    return out


def as_double(df: DataFrame, c: str) -> Column:
    """A numeric or boolean column as double; NaN becomes null."""
    v = F.col(c).cast("int").cast("double") if isinstance(df.schema[c].dataType, T.BooleanType) else F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null when undefined."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def _long_rows(row_structs: list[Column]) -> Column:
    return F.inline(F.array(*row_structs))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column."""
    long = df.select(*(F.col(c).cast("double").alias(c) for c in columns)).unpivot([], list(columns), "column", "v")
    own = long.groupBy("column").agg(F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                                     F.min("v").alias("min"), F.max("v").alias("max"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    quarters = grouped_quantiles(long, "column", "v", (0.25, 0.5, 0.75)).drop("n")
    return names.join(own, "column", "left").join(quarters, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"), "max")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: simple type name, null and non-null counts, null share and rank."""
    cols = df.columns
    aggs = [F.count("*").alias("_rows")] + [F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    long = row.select(F.col("_rows"), _long_rows([
        F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("type"), F.col(f"_n{i}").alias("non_null"))
        for i, c in enumerate(cols)]))
    long = long.withColumn("nulls", F.col("_rows") - F.col("non_null")).withColumn(
        "null_share", F.try_divide(F.col("nulls").cast("double"), F.col("_rows").cast("double")))
    w = Window.orderBy(F.col("null_share").desc_nulls_last(), F.col("column").asc())
    return long.select("column", "type", "nulls", "non_null", "null_share",
                       F.row_number().over(w).alias("rank"))


# ---------------------------------------------------------------- distributions

def bounds(df: DataFrame, c: Column) -> tuple[float | None, float | None, int]:
    """Minimum, maximum and count of non-null values (three scalars to the driver)."""
    r = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi"), F.count(c).alias("n")).first()
    return r["lo"], r["hi"], r["n"]


def histogram(df: DataFrame, value: Column, bins: int = 50, spark: SparkSession | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; the last bin is closed."""
    spark = spark or df.sparkSession
    v = df.select(value.cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    lo, hi, n = bounds(v, F.col("v"))
    schema = "bin int, lower double, upper double, n long"
    if not n:
        return spark.createDataFrame([], schema)
    width = (hi - lo) / bins
    if width == 0:
        idx = F.lit(1)
    else:
        idx = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = v.groupBy(idx.alias("bin")).agg(F.count("*").alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    return out


def density_curve(df: DataFrame, value: Column, points: int = 200, spark: SparkSession | None = None) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on ``points`` even grid points.

    Values are first reduced to counts and means of bins a hundredth of the
    bandwidth wide, and each bin reaches the grid points within eight
    bandwidths. So the work does not grow with the number of distinct values
    times the grid. The error is at most 1.3e-5 of the kernel's peak, and none
    where bins hold one distinct value, as for whole minutes.
    """
    spark = spark or df.sparkSession
    v = df.select(value.cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    r = v.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"),
              F.max("v").alias("hi")).first()
    n, s = r["n"], r["s"]
    if n is None or n < 2 or s is None or s == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    lo, hi = r["lo"], r["hi"]
    h = s * n ** (-1 / 5)
    step = (hi - lo) / max(points - 1, 1)
    bins = v.groupBy(F.floor((F.col("v") - lo) / (h / 100)).alias("bin")).agg(
        F.count("*").alias("c"), F.when(F.min("v") == F.max("v"), F.min("v")).otherwise(F.avg("v")).alias("v"))
    first = F.greatest(F.ceil((F.col("v") - lo - 8 * h) / step), F.lit(0))
    last = F.least(F.floor((F.col("v") - lo + 8 * h) / step), F.lit(points - 1))
    near = bins.where(first <= last).select("v", "c", F.explode(F.sequence(first, last)).alias("point"))
    x = F.lit(lo) + F.col("point") * F.lit(step)
    sums = near.groupBy("point").agg(F.sum(F.col("c") * F.exp(-F.pow(x - F.col("v"), 2) / F.lit(2 * h * h))).alias("s"))
    return spark.range(points).withColumnRenamed("id", "point").join(sums, "point", "left").select(
        (F.col("point") + 1).cast("int").alias("point"), x.alias("x"),
        (F.coalesce("s", F.lit(0.0)) / F.lit(n * h * math.sqrt(2 * math.pi))).alias("density"))


def box_stats(df: DataFrame, value: str, by: str, k: float = 1.5) -> DataFrame:
    """Quartiles, Tukey whiskers and outlier count per group."""
    rows = df.select(F.col(by).alias("group"), F.col(value).cast("double").alias("v")).where(
        F.col("group").isNotNull() & F.col("v").isNotNull())
    q = grouped_quantiles(rows, "group", "v", (0.25, 0.5, 0.75)).select(
        "group", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    reach = F.lit(k) * (F.col("q3") - F.col("q1"))
    inside = F.col("v").between(F.col("q1") - reach, F.col("q3") + reach)
    # The whiskers end at the outermost values inside the fences, so all others are outliers.
    w = rows.join(q, "group").groupBy("group").agg(
        F.min(F.when(inside, F.col("v"))).alias("whisker_low"), F.max(F.when(inside, F.col("v"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"))
    return q.join(w, "group").select("group", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


# ---------------------------------------------------------------- correlations

def _moments(batches: Iterator[pd.DataFrame], means: np.ndarray) -> Iterator[pd.DataFrame]:
    """For every ordered pair of columns, sums and ends of the first over the rows that have both."""
    k = len(means)
    sums = np.zeros((4, k, k))
    low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
    for batch in batches:
        x = batch.to_numpy(float) - means
        present = ~np.isnan(x)
        filled, there = np.where(present, x, 0), present.astype(float)
        sums += [there.T @ there, filled.T @ there, (filled**2).T @ there, filled.T @ filled]
        for j in range(k):
            rows, has = x[present[:, j]], present[present[:, j]]
            low[:, j] = np.minimum(low[:, j], np.where(has, rows, np.inf).min(axis=0, initial=np.inf))
            high[:, j] = np.maximum(high[:, j], np.where(has, rows, -np.inf).max(axis=0, initial=-np.inf))
    yield pd.DataFrame([[x.ravel().tolist() for x in (*sums, low, high)]], columns=[*"nsqp", "low", "high"])


def correlation_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every ordered pair (a, b) of columns: pairwise n and Pearson correlation.

    Each task sums up its rows in matrices of columns by columns, which add up
    to those of the table, so one small row a task is shuffled. Values are taken
    from the column's mean, which keeps the sums exact enough. Pairs in which a
    column has one value only have no correlation.
    """
    columns = list(columns)
    k = len(columns)
    values = written_stage(df.select(*(as_double(df, c).alias(f"c{i}") for i, c in enumerate(columns))), "numbers")
    means = np.array([x or 0.0 for x in values.agg(*(F.avg(c) for c in values.columns)).first()])
    parts = values.mapInPandas(lambda batches: _moments(batches, means), ", ".join(
        f"{c} array<double>" for c in (*"nsqp", "low", "high")))
    merged = parts.select(F.posexplode(F.arrays_zip(*parts.columns))).select("pos", "col.*").groupBy("pos").agg(
        *(F.sum(c).alias(c) for c in "nsqp"), F.min("low").alias("low"), F.max("high").alias("high"))
    # One row for each pair of columns, whatever the size of the table.
    found = merged.toPandas().set_index("pos").reindex(range(k * k)).fillna(0)
    n, s, q, p, low, high = (found[c].to_numpy().reshape(k, k) for c in (*"nsqp", "low", "high"))
    with np.errstate(all="ignore"):
        spread = np.sqrt(q - s * s / n)
        r = (p - s * s.T / n) / (spread * spread.T)
    varies = low < high
    rows = [(a, b, int(n[i, j]), None if not (varies[i, j] and varies[j, i]) else 1.0 if i == j else float(np.clip(r[i, j], -1, 1)))
            for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, n long, correlation double")


def top_k_frequent(df: DataFrame, column: str, k: int, sentinels: bool = True) -> DataFrame:
    """The k commonest non-null values with rank by count descending, then value."""
    v = null_if_sentinel(column) if sentinels else F.col(column)
    counts = df.select(v.alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count("*").alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("value").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("value").asc())
    return top.select(F.row_number().over(w).alias("rank"), "value", "n")


def grouped_histogram(long: DataFrame, keys: Sequence[str], value: str = "value", bins: int = 50,
                      extra: dict[str, Column] | None = None) -> DataFrame:
    """Equal-width histogram of ``value`` per group, each on its own [min, max]; the last bin is closed.

    The range table, one row per group, is broadcast: callers group by a fixed
    set of labels (providers, features), never by a data key. ``extra``
    (name to aggregate column) is computed in the same pass as the range, over
    the same non-null rows, and repeated on every bin row of its group.
    """
    v = long.where(F.col(value).isNotNull() & ~F.isnan(value))
    more = list((extra or {}).keys())
    rng = v.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"),
                               *[c.alias(n) for n, c in (extra or {}).items()])
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    idx = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col(value) - F.col("_lo")) / width).cast("int") + 1, F.lit(bins)))
    counts = v.join(F.broadcast(rng), list(keys)).groupBy(*keys, idx.alias("bin")).agg(F.count("*").alias("n"))
    grid = rng.select(*keys, "_lo", "_hi", *more,
                      F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    lower = F.col("_lo") + (F.col("bin") - 1) * w
    upper = F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w)
    return out.select(*keys, *more, "bin", lower.alias("lower"), upper.alias("upper"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))
