import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac.operators import metrics, stats


def test_histogram_matches_numpy(spark):
    vals = [-31.0, -5.0, 0.0, 2.0, 2.0, 7.5, 40.0, 250.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    got = stats.histogram(df, F.col("v"), 10).orderBy("bin").toPandas()
    counts, edges = np.histogram(vals, bins=10)
    assert got.n.tolist() == counts.tolist()
    assert np.allclose(got.lower, edges[:-1]) and np.allclose(got.upper, edges[1:])


def test_histogram_constant_values(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    got = stats.histogram(df, F.col("v"), 5).orderBy("bin").collect()
    assert [r["n"] for r in got] == [2, 0, 0, 0, 0] and all(r["lower"] == r["upper"] == 3.0 for r in got)


def test_density_brute_force(spark):
    vals = [1.0, 2.0, 2.0, 5.0, 9.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = stats.density_curve(df, F.col("v"), 7).orderBy("point").toPandas()
    a = np.array(vals)
    h = a.std(ddof=1) * len(a) ** (-1 / 5)
    xs = np.linspace(a.min(), a.max(), 7)
    want = [np.exp(-((x - a) ** 2) / (2 * h * h)).sum() / (len(a) * h * math.sqrt(2 * math.pi)) for x in xs]
    assert np.allclose(got.x, xs) and np.allclose(got.density, want)


def test_box_stats_matches_numpy(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 50.0]
    df = spark.createDataFrame([("g", v) for v in vals], "grp string, v double")
    r = stats.box_stats(df, "v", "grp").first()
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    assert (r["q1"], r["median"], r["q3"]) == (q1, med, q3)
    assert r["whisker_high"] == 6.0 and r["whisker_low"] == 1.0 and r["outliers"] == 1


def test_correlations_match_pandas_pairwise(spark):
    pdf = pd.DataFrame({"a": [1.0, 2.0, 3.0, 4.0, None, 6.0], "b": [2.0, 1.0, 4.0, None, 5.0, 7.0],
                        "c": [1.0, 1.0, 1.0, 1.0, 1.0, 1.0]})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b double, c double")
    got = {(r.column_a, r.column_b): r.correlation for r in stats.correlation_long(df, ["a", "b", "c"]).collect()}
    want = pdf.corr()
    assert got[("a", "b")] == pytest.approx(want.loc["a", "b"]) and got[("b", "a")] == got[("a", "b")]
    assert got[("a", "a")] == 1.0 and got[("a", "c")] is None


def test_auc_and_ap_match_brute_force(spark):
    rng = np.random.default_rng(7)
    y = rng.integers(0, 2, 300)
    p = np.round(np.clip(0.3 * y + rng.random(300) * 0.7, 0, 1), 2)
    df = spark.createDataFrame(pd.DataFrame({"label": y.astype(int), "probability": p}))
    r = metrics.auc_and_average_precision(df).first()
    pos, neg = p[y == 1], p[y == 0]
    auc = np.mean([(1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg])
    ap = 0.0
    prev_recall = 0.0
    for t in sorted(set(p), reverse=True):
        sel = p >= t
        tp = (y[sel] == 1).sum()
        recall = tp / (y == 1).sum()
        ap += (recall - prev_recall) * tp / sel.sum()
        prev_recall = recall
    assert r["auc"] == pytest.approx(auc) and r["average_precision"] == pytest.approx(ap)


def test_classification_report_threshold(spark):
    df = spark.createDataFrame([(0, 0.5), (1, 0.7), (1, 0.2), (0, 0.1)], "label int, probability double")
    s = df.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))
    rep = {r["class"]: r for r in metrics.classification_report(s).collect()}
    assert rep["1"]["precision"] == 0.5 and rep["1"]["recall"] == 0.5 and rep["accuracy"]["f1"] == 0.5


def test_correlations_equal_spark_on_pairs_with_gaps(spark):
    draw = random.Random(2)
    rows = []
    for _ in range(3000):
        a = 1e9 + draw.random()
        rows.append((a if draw.random() < 0.9 else None, 3 * a + draw.random() if draw.random() < 0.5 else None,
                     draw.choice([float("nan"), 1.0, 2.0]), 0.1, None, draw.random() < 0.5))
    table = spark.createDataFrame(rows, "a double, b double, c double, same double, none double, flag boolean").repartition(5)
    found = {(r["column_a"], r["column_b"]): r for r in stats.correlation_long(table, table.columns).collect()}
    assert len(found) == 36
    for (x, y), r in found.items():
        both = table.select(stats.as_double(table, x).alias("x"), stats.as_double(table, y).alias("y")).dropna()
        n, want = both.agg(F.count("*"), stats.safe_corr(F.col("x"), F.col("y"))).first()
        # Rounding gives Spark a spread where a column holds one fraction only.
        want = None if "same" in (x, y) else want
        assert r["n"] == n and (r["correlation"] is None) == (want is None)
        assert want is None or abs(r["correlation"] - want) < 1e-6


def test_density_of_a_continuous_column_is_within_its_bound(spark):
    draw = random.Random(5)
    values = [draw.gauss(0, 1) for _ in range(2000)] + [40.0]
    found = stats.density_curve(spark.createDataFrame([(v,) for v in values], "v double"), F.col("v"), 60).orderBy("point").toPandas()
    x = np.linspace(min(values), max(values), 60)
    h = np.std(values, ddof=1) * len(values) ** -0.2
    peak = 1 / (h * np.sqrt(2 * np.pi))
    want = np.exp(-((x[:, None] - np.array(values)) ** 2) / (2 * h * h)).mean(axis=1) * peak
    assert np.allclose(found["x"], x) and np.abs(found["density"] - want).max() < 1.3e-5 * peak
