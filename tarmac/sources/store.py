"""Incremental per-station store of archive observations.

Rows are appended as Parquet partitioned by (station, run_id, date) under
``rows``; nothing is ever replaced or deleted. After a run's rows are written
a manifest row (station, range_start, range_end, range_id, run_id) is appended
for each station it loaded. A station's current entry is its latest manifest
row, and readers keep only rows of that entry's run, so a changed range
supersedes older rows, and a run stopped before its manifest append leaves
rows that no reader sees (the next run loads that station again).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from tarmac import config
from tarmac.plans.observations import valid_airports
from tarmac.session import checkpointed, source_folder
from tarmac.sources.tables import parse_archive_valid, path_exists, table

MANIFEST_SCHEMA = ("station string, range_start timestamp, range_end timestamp, range_id string, run_id string, "
                   "written_at timestamp")


def station_ranges(schedule: DataFrame, airports: DataFrame, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Per ICAO station of the flights' arrival airports: whole days from first to last ATA, padded a day."""
    lk = valid_airports(airports, as_of).select(F.col("IataAirportCode").alias("_iata"),
                                                F.col("IcaoAirportCode").alias("station")).distinct()
    f = schedule.where(F.col("ActualArrivalTimeUtc").isNotNull()).join(
        lk, F.col("ArrivalAirport") == F.col("_iata"), "inner")
    g = f.groupBy("station").agg(F.min("ActualArrivalTimeUtc").alias("_lo"), F.max("ActualArrivalTimeUtc").alias("_hi"))
    one_day = F.make_dt_interval(F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    g = g.select("station",
                 (F.date_trunc("DAY", "_lo") - one_day).alias("range_start"),
                 (F.date_trunc("DAY", "_hi") + one_day + one_day).alias("range_end"))
    return g.withColumn("range_id", F.concat_ws("_", F.date_format("range_start", "yyyyMMdd"),
                                                F.date_format("range_end", "yyyyMMdd")))


def _read_manifest(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/_runs"
    if path_exists(spark, path):
        return spark.read.schema(MANIFEST_SCHEMA).parquet(path)
    # The optimizer sees that this is empty and drops the joins with it; rows from Python would need a worker in each task.
    return spark.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(MANIFEST_SCHEMA)]).where(F.lit(False))


def current_ranges(manifest: DataFrame) -> DataFrame:
    w = Window.partitionBy("station").orderBy(F.col("written_at").desc(), F.col("range_id").desc())
    return manifest.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "written_at")


def refresh_station_store(spark: SparkSession, ranges: DataFrame, archive: DataFrame, store: str,
                          force: bool = False) -> DataFrame:
    """Load every station whose range changed (or all, when forced) and return the current store."""
    manifest = _read_manifest(spark, store)
    todo = ranges if force else ranges.join(current_ranges(manifest),
                                            ["station", "range_start", "range_end", "range_id"], "left_anti")
    todo = checkpointed(todo)
    if todo.limit(1).count() > 0:
        parsed = archive.select("station", parse_archive_valid("valid").alias("valid"), "metar").where(
            F.col("valid").isNotNull())
        # One row a station: small enough to send to every task, so no task holds all rows of a station.
        rows = parsed.join(F.broadcast(todo), "station", "inner").where(
            (F.col("valid") >= F.col("range_start")) & (F.col("valid") < F.col("range_end")))
        run_id = uuid.uuid4().hex
        # Copies share a station and day, so one exchange serves both the distinct rows and one file a folder. Each task
        # moves its own files into place: nobody reads them before the manifest names their run.
        (rows.select("station", F.lit(run_id).alias("run_id"), F.to_date("valid").alias("date"), "valid", "metar")
         .repartition("station", "date").distinct()
         .write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
         .partitionBy("station", "run_id", "date").parquet(f"{store}/rows"))
        todo.select("station", "range_start", "range_end", "range_id", F.lit(run_id).alias("run_id"),
                    F.current_timestamp().alias("written_at")).write.mode("append").parquet(f"{store}/_runs")
    return read_station_store(spark, store)


def read_station_store(spark: SparkSession, store: str) -> DataFrame:
    """The store's current rows: one per distinct (station, valid, metar) of each station's current run."""
    cur = current_ranges(_read_manifest(spark, store)).select("station", "run_id")
    if not path_exists(spark, f"{store}/rows"):
        return spark.createDataFrame([], "station string, valid timestamp, metar string")
    data = spark.read.parquet(f"{store}/rows")
    return data.join(cur, ["station", "run_id"], "left_semi").select(
        "station", "valid", "metar").distinct()


def station_store_refresh(spark: SparkSession, root: str, store: str | None = None, force: bool = False,
                          as_of: dt.datetime = config.AS_OF) -> DataFrame:
    store = store or source_folder(spark, "station_store", root)
    ranges = station_ranges(table(spark, root, "flight_schedule"), table(spark, root, "airports"), as_of)
    return refresh_station_store(spark, ranges, table(spark, root, "station_archive"), store, force)


# Reference SQL (DuckDB): the store after a run, for airports valid at 2026-01-01: each station's archive rows
# with a parsable time from the day before its first arrival to the end of the day after its last.
STATION_STORE_REFRESH_SQL = r"""
WITH lk AS (
  SELECT DISTINCT IataAirportCode AS iata, IcaoAirportCode AS station FROM airports
  WHERE DateFrom <= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00' <= DateUntil),
r AS (
  SELECT lk.station,
         date_trunc('day', min(s.ActualArrivalTimeUtc)) - INTERVAL 1 DAY AS range_start,
         date_trunc('day', max(s.ActualArrivalTimeUtc)) + INTERVAL 2 DAY AS range_end
  FROM flight_schedule s JOIN lk ON s.ArrivalAirport = lk.iata
  WHERE s.ActualArrivalTimeUtc IS NOT NULL
  GROUP BY lk.station),
a AS (
  SELECT station, CAST(strptime(valid, '%Y-%m-%d %H:%M') AS TIMESTAMPTZ) AS valid, metar FROM station_archive
  WHERE regexp_full_match(valid, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}') AND try_strptime(valid, '%Y-%m-%d %H:%M') IS NOT NULL)
SELECT DISTINCT a.station, a.valid, a.metar
FROM a JOIN r ON a.station = r.station
WHERE a.valid >= r.range_start AND a.valid < r.range_end
"""
