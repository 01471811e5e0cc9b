import datetime as dt
import tempfile

import pytest

from comparison import assert_frames_equal, duck
from pyspark.sql import functions as F

from tarmac.sources import store


def test_station_store_rerun_and_force_give_same_rows(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tarmac-store-")
    first = sorted(map(tuple, store.station_store_refresh(spark, sf001, store=folder).collect()))
    again = sorted(map(tuple, store.station_store_refresh(spark, sf001, store=folder).collect()))
    forced = sorted(map(tuple, store.station_store_refresh(spark, sf001, store=folder, force=True).collect()))
    assert first == again == forced and len(first) > 0
    assert len(set(first)) == len(first)


def test_the_days_of_a_station_are_written_by_several_tasks_in_one_file_each(spark, tmp_path):
    # Made-up reports: three stations, ten days, 24 reports a day, each of them twice.
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(hours=h) for h in range(240)]
    archive = spark.createDataFrame([(s, f"{t:%Y-%m-%d %H:%M}", f"{s} {t:%d%H}") for s in ("EAAA", "EBBB", "ECCC") for t in times] * 2,
                                    "station string, valid string, metar string")
    ranges = spark.createDataFrame([(s, start, start + dt.timedelta(days=10), "r") for s in ("EAAA", "EBBB", "ECCC")],
                                   "station string, range_start timestamp, range_end timestamp, range_id string")
    # Small shuffles are left in many tasks, as large ones are.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = store.refresh_station_store(spark, ranges, archive, str(tmp_path))
        assert rows.count() == 3 * 240 == rows.distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = list(tmp_path.glob("rows/station=*/run_id=*/date=*/*.parquet"))
    assert len(files) == len({f.parent for f in files}) == 30
    # The names begin with the number of the task.
    assert len({f.name.split("-")[1] for f in files if "station=EAAA" in str(f)}) > 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_store_equals_reference_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = store.station_store_refresh(spark, root, store=tempfile.mkdtemp(prefix="store-")).toPandas()
    assert_frames_equal(got, duck(root, store.STATION_STORE_REFRESH_SQL), ["station", "valid", "metar"])


def test_a_new_store_has_an_empty_manifest_that_needs_no_join(spark, tmp_path):
    manifest = store._read_manifest(spark, str(tmp_path))
    assert [f"{n} {t}" for n, t in manifest.dtypes] == store.MANIFEST_SCHEMA.split(", ") and manifest.count() == 0
    ranges = spark.range(3).select(F.col("id").cast("string").alias("station"))
    todo = ranges.join(store.current_ranges(manifest), "station", "left_anti")
    assert "Join" not in todo._jdf.queryExecution().optimizedPlan().toString() and todo.count() == 3
