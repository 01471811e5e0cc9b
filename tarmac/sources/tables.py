"""Readers for the source tables.

Every table is Parquet in one folder (``<root>/<name>.parquet``). Readers fix
the session zone to UTC, cast naive timestamps that mean UTC once, and check
that the columns a job needs are present.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import ensure_utc

TABLES = (
    "legs",
    "flight_schedule",
    "plans",
    "airports",
    "route_regions",
    "plan_history",
    "station_weather",
    "station_archive",
    "vendor_forecasts",
    "flat_forecasts",
    "fuel_approvals",
    "fuel_actuals",
)


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Raise ValueError naming every required column the frame lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """The optional columns that exist, in the order asked for."""
    present = set(df.columns)
    return [c for c in columns if c in present]


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Load a Parquet table; a missing path raises."""
    ensure_utc(spark)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def load_or_build(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The Parquet dataset at ``path`` when a finished write is there, else ``build()`` written there first.

    A finished write is one with the ``_SUCCESS`` marker that Spark leaves last:
    either at ``path`` itself or in one of its ``attempt-*`` folders, the
    latest of which is read. A new build goes to a fresh attempt folder, so a
    folder left by an interrupted write is never read and never removed.
    """
    base = path.rstrip("/")
    if path_exists(spark, f"{base}/_SUCCESS"):
        return scan_parquet(spark, base)
    done = _finished_attempts(spark, base)
    if done:
        return scan_parquet(spark, done[-1])
    target = f"{base}/attempt-{uuid.uuid4().hex}"
    build().write.parquet(target)
    return scan_parquet(spark, target)


def _finished_attempts(spark: SparkSession, base: str) -> list[str]:
    """Attempt folders under ``base`` holding a finished write, oldest first."""
    if not path_exists(spark, base):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for st in fs.listStatus(root):
        p = st.getPath()
        if st.isDirectory() and p.getName().startswith("attempt-") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            found.append((st.getModificationTime(), p.toString()))
    return [p for _, p in sorted(found)]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load source table ``name`` from folder ``root``."""
    return scan_parquet(spark, f"{root.rstrip('/')}/{name}.parquet")


ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("valid", T.StringType()),
        T.StructField("metar", T.StringType()),
    ]
)


def parse_archive_valid(col: str = "valid") -> F.Column:
    """``yyyy-MM-dd HH:mm`` text as a UTC instant; anything else is null."""
    text = F.col(col)
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm")),
    )


def union_relaxed(*dfs: DataFrame) -> DataFrame:
    """Union all by name; columns missing on one side become null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
