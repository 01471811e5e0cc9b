"""Versioned snapshot: both copies hold exactly the input rows and the metadata record says so."""

import datetime as dt
import tempfile

from tarmac.plans.observations import primary_observation_match
from tarmac.plans.weather_quality import weather_dataset_snapshot


def test_snapshot_copies_and_metadata(spark, sf001):
    folder = tempfile.mkdtemp(prefix="snap-")
    meta = weather_dataset_snapshot(spark, sf001, version="v7", out=folder).collect()
    assert len(meta) == 1
    m = meta[0]
    assert (m["version"], m["start_date"], m["end_date"]) == ("v7", dt.date(2025, 1, 1), dt.date(2025, 12, 31))
    assert m["elapsed_seconds"] > 0
    source = primary_observation_match(spark, sf001)
    parquet = spark.read.parquet(f"{folder}/v7/parquet")
    csv = spark.read.option("header", True).schema(parquet.schema).csv(f"{folder}/v7/csv")
    assert m["rows"] == source.count() == parquet.count() == csv.count()
    assert parquet.exceptAll(source).count() == 0 and source.exceptAll(parquet).count() == 0
    record = spark.read.json(f"{folder}/v7/metadata").collect()
    assert len(record) == 1 and record[0]["version"] == "v7" and record[0]["rows"] == m["rows"]
