"""Delay models: the touchdown-delay classifier and the congestion forest.

Features are assembled with an MLlib pipeline fitted on the training split only
(mean imputation, category indexing with an extra level for unseen values).
Models are saved to the shared work folder; metrics are DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac import config
from tarmac.functions.timecols import bin_index
from tarmac.operators.boosting import fit_with_patience
from tarmac.operators.metrics import auc_and_average_precision, classification_report, confusion_matrix
from tarmac.plans.cleaning import CATEGORICAL_FEATURES, NUMERIC_FEATURES, training_table
from tarmac.plans.congestion import FOREST_FEATURES, congestion_features, hub_rolling
from tarmac.plans.observations import primary_observation_match
from tarmac.plans.weather_features import decode_reports
from tarmac.session import run_folder, source_folder, written_stage
from tarmac.sources.tables import path_exists, table

LABEL = "touchdown_delayed"
SPLITS = ("train", "validation", "test")
#: Look-back windows of hub traffic, in minutes, that are tried as features of the classifier.
GAIN_WINDOWS = (30, 60, 90, 120)


def delay_class_balance(spark: SparkSession, root: str) -> DataFrame:
    s = table(spark, root, "flight_schedule").where(
        F.col("EstimatedTouchDownTimeUtc").isNotNull() & F.col("ActualTouchDownTimeUtc").isNotNull())
    d = F.timestamp_diff("MINUTE", F.col("EstimatedTouchDownTimeUtc"), F.col("ActualTouchDownTimeUtc"))
    m = F.month("HeadStationDepartureDateUtc")
    s = s.select((d > 0).cast("int").alias("label"),
                 F.when(m <= 10, "train").when(m == 11, "validation").otherwise("test").alias("split"))
    per = s.groupBy("split").agg(F.count("*").alias("n"), F.sum("label").alias("positives"))
    # The "all" row sums the (at most three) per-split rows, so the schedule is scanned once and the
    # shuffled partial aggregate is reused; a global aggregate still yields n = 0 on empty input.
    allr = per.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
                   F.sum("positives").alias("positives")).select(F.lit("all").alias("split"), "n", "positives")
    out = per.unionByName(allr)
    return out.select("split", "n", F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                      F.try_divide(F.col("positives").cast("double"), F.col("n").cast("double")).alias("rate"))


def feature_lists(df: DataFrame) -> tuple[list[str], list[str]]:
    present = set(df.columns)
    return [c for c in NUMERIC_FEATURES if c in present], [c for c in CATEGORICAL_FEATURES if c in present]


def feature_pipeline(numeric: list[str], categorical: list[str]) -> list:
    imputed = [f"{c}__imp" for c in numeric]
    indexed = [f"{c}__idx" for c in categorical]
    return [
        Imputer(inputCols=numeric, outputCols=imputed, strategy="mean"),
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + indexed, outputCol="features", handleInvalid="keep"),
    ]


def prepare_training_rows(df: DataFrame, numeric: Sequence[str] = (), categorical: Sequence[str] = ()):
    """Key, split, label and features of the training table, and the names of the features.

    The classifier's own features come first, then those named besides.
    """
    own = feature_lists(df)
    numeric, categorical = [*own[0], *numeric], [*own[1], *categorical]
    rows = df.select("flight_leg_key", "split", F.col(LABEL).cast("double").alias("label"),
                     *[F.col(c).cast("double").alias(c) for c in numeric],
                     *[F.col(c).cast("string").alias(c) for c in categorical])
    return rows, numeric, categorical


def train_delay_classifier(training: DataFrame, max_iter: int = 1000, seed: int = 42, patience: int = 50,
                           more_numeric: Sequence[str] = (), more_categorical: Sequence[str] = ()):
    """Fit the feature pipeline on train rows and a class-weighted GBT of at most ``max_iter`` trees.

    With validation rows, boosting stops once their loss has not improved for
    ``patience`` trees, and the trees up to the least loss are kept. Numeric
    features without any value in the train rows are left out.
    """
    rows, numeric, categorical = prepare_training_rows(training, more_numeric, more_categorical)
    train = rows.where(F.col("split") == "train")
    stats = train.agg(F.sum("label").alias("pos"), F.count("*").alias("n"), *[F.count(c).alias(c) for c in numeric]).first()
    numeric = [c for c in numeric if stats[c]]
    pos, n = (stats["pos"] or 0), stats["n"]
    prep = Pipeline(stages=feature_pipeline(numeric, categorical)).fit(train)
    # Trees need at least as many bins as the largest category count (plus the unseen level).
    largest = max([len(a) for m in prep.stages if hasattr(m, "labelsArray") for a in m.labelsArray] + [0])
    # The weight balances the classes in training only; validation rows count alike.
    data = prep.transform(rows.where(F.col("split") != "test")).select("split", "label", "features", F.when(
        (F.col("label") == 1) & (F.col("split") == "train"), F.lit((n - pos) / pos if pos else 1.0)).otherwise(1.0).alias("weight"))
    trees = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", stepSize=0.05,
                          maxIter=max_iter, maxDepth=6, minInstancesPerNode=50,
                          subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=seed, maxBins=max(32, largest + 2))
    model = fit_with_patience(trees, data.where("split = 'train'"), data.where("split = 'validation'"), patience)
    return PipelineModel(stages=[*prep.stages, model]), numeric, categorical


def score(model: PipelineModel, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    p = model.transform(rows).withColumn("probability_1", vector_to_array("probability")[1])
    return p.select("flight_leg_key", "split", F.col("label").cast("int").alias("label"),
                    F.col("probability_1").alias("probability"),
                    (F.col("probability_1") >= F.lit(threshold)).cast("int").alias("prediction"))


def model_path(spark: SparkSession, root: str) -> str:
    """Folder of the classifier's saved models for one source folder."""
    return source_folder(spark, "delay_classifier", root)


def fit_and_save(spark: SparkSession, root: str, max_iter: int = 1000):
    """Fit, save to a new folder, then append that folder to the model manifest.

    The manifest entry is written last, so a model whose save was interrupted
    is never listed; earlier models are kept.
    """
    training = training_table(spark, root)
    model, numeric, categorical = train_delay_classifier(training, max_iter)
    path = run_folder(spark, "delay_classifier", root)
    model.write().save(path)
    spark.createDataFrame([(path,)], "path string").select("path", F.current_timestamp().alias("saved_at")).write.mode(
        "append").parquet(f"{model_path(spark, root)}/_manifest")
    return model, training, path


def split_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows, positives, AUC and average precision of a model per split."""
    scored = score(model, rows)
    counts = scored.groupBy("split").agg(F.count("*").alias("n"), F.sum("label").cast("long").alias("positives"))
    metrics = auc_and_average_precision(scored, groups=["split"])
    return counts.join(metrics, "split", "left").select("split", "n", "positives", "auc", "average_precision")


def delay_classifier_training(spark: SparkSession, root: str, max_iter: int = 1000) -> DataFrame:
    """Fit, save, and report n, positives, AUC and average precision per split."""
    model, training, _ = fit_and_save(spark, root, max_iter)
    return split_scores(model, prepare_training_rows(training)[0])


def feature_gain(training: DataFrame, reports: DataFrame, traffic: DataFrame, max_iter: int = 1000, seed: int = 42) -> DataFrame:
    """Scores of the delay classifier without and with observed weather and hub traffic, per split.

    ``reports`` has a ``flight_leg_key`` and decoded features, ``traffic`` a
    ``bin`` of scheduled arrival time and counts. Both models see the same rows:
    flights that lack either keep imputed values.
    """
    once = reports.dropDuplicates(["flight_leg_key"])
    rows = training.withColumn("bin", bin_index("fl_sibt")).join(once, "flight_leg_key", "left").join(traffic, "bin", "left")
    rows = written_stage(rows.drop("bin"), "feature_gain")
    texts = [f.name for f in reports.schema if f.dataType.simpleString() == "string" and f.name != "flight_leg_key"]
    numbers = [c for c in (*reports.columns, *traffic.columns) if c not in (*texts, "flight_leg_key", "bin")]

    def scores(name: str, *more: Sequence[str]) -> DataFrame:
        model = train_delay_classifier(rows, max_iter, seed, more_numeric=more[0], more_categorical=more[1])[0]
        found = split_scores(model, prepare_training_rows(rows, *more)[0])
        return found.select(F.lit(name).alias("feature_set"), *found.columns)

    # Boosting runs many short jobs one after the other, so both models are fitted side by side.
    with ThreadPoolExecutor(2) as pool:
        plan, full = pool.submit(scores, "plan", (), ()), pool.submit(scores, "full", numbers, texts)
        return plan.result().unionByName(full.result())


def delay_model_feature_gain(spark: SparkSession, root: str, hub: str = config.HUB, max_iter: int = 1000) -> DataFrame:
    """What the decoded report at arrival and the hub's arrivals in the last two hours add to the delay classifier."""
    matches = primary_observation_match(spark, root).select(F.col("flight_key_id").alias("flight_leg_key"), "t0_report")
    reports = decode_reports(matches, ("t0_report",)).drop("t0_report")
    rolling = hub_rolling(table(spark, root, "legs"), hub, GAIN_WINDOWS).where("direction = 'arrival'")
    return feature_gain(training_table(spark, root), reports, rolling.select("bin", *(f"prev_{w}" for w in GAIN_WINDOWS)), max_iter)


def load_or_fit(spark: SparkSession, root: str):
    """(model, training table, model folder): the latest listed model of this source folder, or a new fit."""
    manifest = f"{model_path(spark, root)}/_manifest"
    if path_exists(spark, manifest):
        latest = spark.read.parquet(manifest).orderBy(F.col("saved_at").desc(), F.col("path").desc()).first()
        if latest is not None:
            return PipelineModel.load(latest["path"]), training_table(spark, root), latest["path"]
    return fit_and_save(spark, root)


def delay_scoring(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Score the test split; write the confusion matrix and classification report beside the model."""
    model, training, _ = load_or_fit(spark, root)
    rows, _, _ = prepare_training_rows(training)
    scored = score(model, rows.where(F.col("split") == "test"), threshold)
    base = run_folder(spark, "delay_scoring", root)
    scored.write.parquet(f"{base}/scores")
    s = spark.read.parquet(f"{base}/scores")
    confusion_matrix(s).write.parquet(f"{base}/confusion_matrix")
    classification_report(s).write.parquet(f"{base}/classification_report")
    return s.select("flight_leg_key", "label", "probability", "prediction")


def delay_feature_importance(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    """Features ranked by total gain (normalised importance) and by number of splitting nodes."""
    model, _, saved = load_or_fit(spark, root)
    assembler = [s for s in model.stages if isinstance(s, VectorAssembler)][0]
    names = [c.removesuffix("__imp").removesuffix("__idx") for c in assembler.getInputCols()]
    gbt = [s for s in model.stages if isinstance(s, GBTClassificationModel)][0]
    gain = gbt.featureImportances.toArray().tolist()
    gains = spark.createDataFrame([(names[i], float(v)) for i, v in enumerate(gain) if v > 0],
                                  "feature string, value double")
    stage_dirs = f"{saved}/stages"
    jvm = spark.sparkContext._jvm
    fs_path = jvm.org.apache.hadoop.fs.Path(stage_dirs)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    gbt_dir = [st.getPath().toString() for st in fs.listStatus(fs_path) if "GBT" in st.getPath().getName()][0]
    nodes = spark.read.parquet(f"{gbt_dir}/data")
    name_map = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "idx int, feature string")
    splits = nodes.where(F.col("nodeData.leftChild") != -1).groupBy(
        F.col("nodeData.split.featureIndex").alias("idx")).agg(F.count("*").cast("double").alias("value"))
    splits = splits.join(F.broadcast(name_map), "idx").select("feature", "value")
    parts = []
    for measure, d in (("gain", gains), ("splits", splits)):
        w = Window.orderBy(F.col("value").desc(), F.col("feature").asc())
        parts.append(d.orderBy(F.col("value").desc(), F.col("feature").asc()).limit(k).select(
            F.lit(measure).alias("measure"), F.row_number().over(w).alias("rank"), "feature", "value"))
    return parts[0].unionByName(parts[1])


def forest_importance(rows: DataFrame, features: Sequence[str] = FOREST_FEATURES, trees: int = 100, seed: int = 42) -> DataFrame:
    """Features ranked by their share in a forest of touchdown delay, fitted on the rows that lack none of them."""
    label = F.col("fl_touchdown_delay_min").cast("double").alias("label")
    data = rows.select(label, *[F.col(c).cast("double").alias(c) for c in features]).dropna()
    forest = RandomForestRegressor(numTrees=trees, featureSubsetStrategy="all", seed=seed)
    model = forest.fit(VectorAssembler(inputCols=list(features), outputCol="features").transform(data))
    ranked = sorted(zip(features, model.featureImportances.toArray().tolist()), key=lambda x: (-x[1], x[0]))
    return rows.sparkSession.createDataFrame([(i, *x) for i, x in enumerate(ranked, 1)], "rank int, feature string, importance double")


def congestion_importance(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Which congestion features of hub arrivals go with their touchdown delay."""
    return forest_importance(congestion_features(spark, root), seed=seed)


# Reference SQL (DuckDB): touchdown delay class balance per split and overall.
DELAY_CLASS_BALANCE_SQL = r"""
WITH s AS (
  SELECT CASE WHEN date_sub('minute', EstimatedTouchDownTimeUtc, ActualTouchDownTimeUtc) > 0 THEN 1 ELSE 0 END AS label,
         CASE WHEN month(HeadStationDepartureDateUtc) <= 10 THEN 'train'
              WHEN month(HeadStationDepartureDateUtc) = 11 THEN 'validation' ELSE 'test' END AS split
  FROM flight_schedule WHERE EstimatedTouchDownTimeUtc IS NOT NULL AND ActualTouchDownTimeUtc IS NOT NULL
)
SELECT split, count(*) AS n, sum(label) AS positives, sum(label) / count(*) AS rate FROM s GROUP BY split
UNION ALL
SELECT 'all', count(*), sum(label), sum(label) / count(*) FROM s
"""
