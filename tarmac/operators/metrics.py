"""Exact ranking metrics for scored rows, computed with per-range prefix sums.

Scores are first reduced to one row per (group, distinct score) with positive
and negative counts. Cumulative counts then come from two windows: one over a
small table of per-range totals (1024 equal score ranges of [0, 1]) and one
within each range, so no single task has to order all scores of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RANGES = 1024


def score_counts(scored: DataFrame, label: str = "label", score: str = "probability",
                 groups: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct score: pos, neg, and the counts of negatives below and rows at or above."""
    g = list(groups)
    s = scored.groupBy(*g, F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    s = s.withColumn("r", F.least(F.floor(F.col("s") * RANGES).cast("int"), F.lit(RANGES - 1)))
    totals = s.groupBy(*g, "r").agg(F.sum("pos").alias("rpos"), F.sum("neg").alias("rneg"))
    wr = Window.partitionBy(*g).orderBy("r")
    totals = totals.select(
        *g, "r",
        F.coalesce(F.sum("rneg").over(wr.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("neg_before"),
        F.coalesce(F.sum("rpos").over(wr.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)).alias("pos_after"),
        F.coalesce(F.sum("rneg").over(wr.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)).alias("neg_after"))
    ws = Window.partitionBy(*g, "r").orderBy("s")
    s = s.withColumns({
        "neg_lt_in": F.coalesce(F.sum("neg").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "pos_ge_in": F.sum("pos").over(ws.rowsBetween(0, Window.unboundedFollowing)),
        "neg_ge_in": F.sum("neg").over(ws.rowsBetween(0, Window.unboundedFollowing)),
    })
    s = s.join(totals, [*g, "r"])
    return s.select(*g, "s", "pos", "neg",
                    (F.col("neg_before") + F.col("neg_lt_in")).alias("neg_lt"),
                    (F.col("pos_after") + F.col("pos_ge_in")).alias("pos_ge"),
                    (F.col("neg_after") + F.col("neg_ge_in")).alias("neg_ge"))


def auc_and_average_precision(scored: DataFrame, label: str = "label", score: str = "probability",
                              groups: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve (ties count half) and step-wise average precision per group."""
    c = score_counts(scored, label, score, groups)
    g = list(groups)
    agg = c.groupBy(*g).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("neg_lt") + F.col("neg") * 0.5)).alias("_u"),
        F.sum(F.col("pos") * F.col("pos_ge") / (F.col("pos_ge") + F.col("neg_ge"))).alias("_ap"))
    return agg.select(*g, F.try_divide(F.col("_u"), (F.col("P") * F.col("N")).cast("double")).alias("auc"),
                      F.try_divide(F.col("_ap"), F.col("P").cast("double")).alias("average_precision"))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return scored.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")).count()


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy and macro and weighted means."""
    per = []
    for k in (0, 1):
        tp = F.count_if((F.col(label) == k) & (F.col(prediction) == k))
        pred_k = F.count_if(F.col(prediction) == k)
        sup = F.count_if(F.col(label) == k)
        per.append(F.struct(F.lit(str(k)).alias("class"), F.try_divide(tp.cast("double"), pred_k.cast("double")).alias(
            "precision"), F.try_divide(tp.cast("double"), sup.cast("double")).alias("recall"), sup.alias("support")))
    row = scored.agg(*[p.alias(f"_c{i}") for i, p in enumerate(per)],
                     F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
                     F.count("*").alias("n"))
    classes = row.select("accuracy", "n", F.inline(F.array("_c0", "_c1")))
    classes = classes.withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                    F.col("precision") + F.col("recall")))
    means = classes.groupBy().agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"), F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"), F.sum("support").alias("ws"), F.first("accuracy").alias("acc"))
    summary = means.select(F.inline(F.array(
        F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("ws").alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), (F.col("wp") / F.col("ws")).alias("precision"),
                 (F.col("wr") / F.col("ws")).alias("recall"), (F.col("wf") / F.col("ws")).alias("f1"),
                 F.col("ws").alias("support")),
        F.struct(F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1"), F.col("ws").alias("support")))))
    return classes.select("class", "precision", "recall", "f1", "support").unionByName(summary)
