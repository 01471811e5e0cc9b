"""Session helpers: time zone, shared work folder and a local builder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Work folders of sessions that name none, by application id.
_LOCAL_WORK: dict[str, str] = {}
#: Whether Spark removes the shuffle files of a query when it ends, not when its plan is forgotten.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_utc(spark: SparkSession) -> None:
    """All instants in the data are UTC; calendar functions must see them so."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    This is the folder named in ``spark.checkpoint.dir``. A session without
    that setting gets a fresh temporary folder if its master is local; on a
    cluster that raises, as executors would each write to their own disk.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        context = spark.sparkContext
        if not context.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        if context.applicationId not in _LOCAL_WORK:
            _LOCAL_WORK[context.applicationId] = tempfile.mkdtemp(prefix="tarmac-work-")
        folder = _LOCAL_WORK[context.applicationId]
    spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster one (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tarmac")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    ensure_utc(spark)
    return spark


def checkpointed(df):
    """Reliable checkpoint into the shared work folder, cutting the lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written_stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Like a reliable checkpoint it cuts the lineage and survives lost
    executors, but the copy is columnar: later passes that touch a few
    columns (each quantile pass of a trim reads one column and the earlier
    bounds) read only those columns instead of whole rows. The shuffle files
    of the write are removed with its end, as nothing reads them again.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/stages/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)
    return spark.read.parquet(path)


def source_folder(spark: SparkSession, name: str, root: str) -> str:
    """A folder under the work folder for state that belongs to one source folder.

    Stateful outputs (stream checkpoints, the incremental store) must not be
    shared between different inputs, so the folder name carries a digest of
    the source path.
    """
    import hashlib

    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{name}/{tag}"


def run_folder(spark: SparkSession, name: str, root: str) -> str:
    """A new folder for one run of a job over one source folder.

    Writers use Spark's default error-if-exists mode on it, so a run never
    replaces what an earlier run wrote; the caller returns what it read back.
    """
    return f"{source_folder(spark, name, root)}/run-{uuid.uuid4().hex}"
