"""Delay classifier: metric bounds, split structure and reproducibility under a fixed seed."""

import datetime as dt
import random

from tarmac.operators import boosting
from tarmac.plans import models


def test_classifier_scores_are_bounded_and_reproducible(spark, data_root):
    root = f"{data_root}/sf0.001"
    first = {r["split"]: r.asDict() for r in models.delay_classifier_training(spark, root, max_iter=100).collect()}
    again = {r["split"]: r.asDict() for r in models.delay_classifier_training(spark, root, max_iter=100).collect()}
    assert first == again
    assert first and set(first) <= {"train", "validation", "test"}
    for r in first.values():
        assert 0 <= r["positives"] <= r["n"]
        for m in ("auc", "average_precision"):
            assert r[m] is None or 0.0 <= r[m] <= 1.0


def test_delay_class_balance_keeps_the_all_row_on_empty_input(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/flight_schedule.parquet").limit(0).write.parquet(str(tmp_path / "flight_schedule.parquet"))
    rows = models.delay_class_balance(spark, str(tmp_path)).collect()
    assert [(r.split, r.n, r.positives, r.rate) for r in rows] == [("all", 0, 0, None)]


def test_delay_class_balance_all_row_sums_the_splits(spark, sf001):
    rows = {r.split: r for r in models.delay_class_balance(spark, sf001).collect()}
    parts = [r for k, r in rows.items() if k != "all"]
    assert rows["all"].n == sum(r.n for r in parts)
    assert rows["all"].positives == sum(r.positives for r in parts)


class _Curve:
    """Stands in for a fitted model whose validation losses are given."""

    def __init__(self, losses):
        self.losses = losses

    def evaluateEachIteration(self, rows):
        return self.losses


def _rounds_tried(spark, monkeypatch, loss, limit=1000):
    """The numbers of trees fitted, the last of which is kept, when round i has ``loss(i)`` on validation rows."""
    tried = []

    def fit(self, data):
        tried.append(self.getMaxIter())
        return _Curve([loss(i) for i in range(self.getMaxIter())])

    monkeypatch.setattr(boosting.GBTClassifier, "fit", fit)
    boosting.fit_with_patience(boosting.GBTClassifier(maxIter=limit), spark.range(1), spark.range(1))
    return tried


def test_boosting_outlasts_a_passing_rise_of_the_loss(spark, monkeypatch):
    def humped(i):
        return 1.0 - i / 100 + (0.3 if 20 <= i < 60 else 0) if i <= 90 else 1.0

    assert _rounds_tried(spark, monkeypatch, humped) == [60, 120, 240, 91]
    assert _rounds_tried(spark, monkeypatch, lambda i: abs(i - 3)) == [60, 4]
    assert boosting.best_round([3, 1, 2, 2, 0], 2) == (2, True)
    assert boosting.best_round([3, 1, 2, 2, 0], 4) == (5, False)


def test_boosting_may_take_1000_trees_with_and_without_validation_rows(spark, monkeypatch):
    assert _rounds_tried(spark, monkeypatch, lambda i: -i) == [60, 120, 240, 480, 960, 1000]
    limits = []
    monkeypatch.setattr(models, "fit_with_patience", lambda trees, *rows: limits.append(trees.getMaxIter()) or models.PipelineModel([]))
    number, category = models.NUMERIC_FEATURES[0], models.CATEGORICAL_FEATURES[0]
    rows = spark.createDataFrame([(f"k{i}", "validation" if i > 7 else "train", i % 2, float(i), "x") for i in range(10)],
                                 f"flight_leg_key string, split string, {models.LABEL} int, `{number}` double, `{category}` string")
    models.train_delay_classifier(rows)
    models.train_delay_classifier(rows.where("split = 'train'"))
    assert limits == [1000, 1000]


def _flights(spark, n=900):
    """Made-up training rows and reports: touchdown is late exactly with 12 knots of wind or more."""
    draw = random.Random(3)
    splits = ["train"] * 7 + ["validation", "test", "test"]
    rows, reports = [], []
    for i in range(n):
        wind = draw.choice([None, *range(2, 24)])
        rows.append((f"f{i}", splits[i % 10], int((wind or 0) >= 12), draw.random() * 100, draw.choice("abc"),
                     dt.datetime(2025, 1, 1) + dt.timedelta(hours=i)))
        if i % 50:
            reports.append((f"f{i}", wind and float(wind), wind is None, None, draw.choice(["N", "S", None])))
    training = spark.createDataFrame(rows, f"flight_leg_key string, split string, {models.LABEL} int, "
                                           "fp_cost_index double, fl_star string, fl_sibt timestamp")
    return training, spark.createDataFrame(reports, "flight_leg_key string, t0_wind_speed double, t0_clouds boolean, "
                                                    "t0_wind_gust double, t0_wind_compass string")


def test_wind_at_arrival_adds_to_the_scores_where_it_decides_the_delay(spark):
    training, reports = _flights(spark)
    traffic = spark.createDataFrame([(int(dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc).timestamp()) // 900, 5)], "bin long, prev_30 long")
    found = {(r["feature_set"], r["split"]): r for r in models.feature_gain(training, reports, traffic, max_iter=12).collect()}
    assert set(found) == {(a, b) for a in ("plan", "full") for b in models.SPLITS}
    for split in models.SPLITS:
        plan, full = found["plan", split], found["full", split]
        assert (plan["n"], plan["positives"]) == (full["n"], full["positives"])
    assert found["full", "test"]["auc"] > 0.9 > 0.7 > found["plan", "test"]["auc"]


def test_forest_ranks_features_of_touchdown_delay_on_complete_rows(spark):
    draw = random.Random(4)
    rows = [(x := draw.random(), draw.random(), 60 * x, -5.0) for _ in range(200)]
    rows += [(None, 0.5, 1e6, 0.0), (0.5, 0.5, None, 1e6)]
    table = spark.createDataFrame(rows, "wave double, noise double, fl_touchdown_delay_min double, fl_block_delay_min double")
    first, second = models.forest_importance(table, ("noise", "wave"), trees=5).collect()
    assert (first["rank"], first["feature"], second["rank"], second["feature"]) == (1, "wave", 2, "noise")
    assert first["importance"] > 0.9 and abs(first["importance"] + second["importance"] - 1) < 1e-9
