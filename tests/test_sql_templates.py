"""SQL templates over the source tables, and datasets that are built once."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac.sources.sql import load_sql_template, register_tables, run_sql, run_sql_template
from tarmac.sources.tables import TABLES, load_or_build


def test_register_tables_finds_every_source_table(spark, sf001):
    assert register_tables(spark, sf001) == [t for t in TABLES if os.path.exists(f"{sf001}/{t}.parquet")]


def test_parameters_are_bound_not_pasted(spark, sf001):
    legs = spark.read.parquet(f"{sf001}/legs.parquet")
    key = legs.agg(F.min("FlightLegUtcId")).first()[0]
    got = run_sql(spark, sf001, "SELECT count(*) AS n FROM legs WHERE FlightLegUtcId = :k", k=key).first()["n"]
    assert got == legs.where(F.col("FlightLegUtcId") == key).count()
    # A value that would end the statement if pasted stays one string literal.
    hostile = "x' OR '1'='1"
    assert run_sql(spark, sf001, "SELECT count(*) AS n FROM legs WHERE FlightLegUtcId = :k", k=hostile).first()["n"] == 0


def test_listing_template_bounds_the_delay_and_orders(spark, sf001):
    hub = spark.read.parquet(f"{sf001}/legs.parquet").groupBy("ActualArrivalAirport").count().orderBy(F.desc("count")).first()[0]
    got = run_sql_template(spark, sf001, "leg_listing", hub=hub, min_minutes=30).collect()
    assert got and all(r["minutes_late"] >= 30 for r in got)
    order = [(r["arrival_day"], -r["minutes_late"], r["leg_key"]) for r in got]
    assert order == sorted(order)


def test_unknown_template_raises():
    with pytest.raises(FileNotFoundError):
        load_sql_template("no_such_query")


def test_load_or_build_builds_once(spark, tmp_path):
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumn("twice", F.col("id") * 2)

    path = str(tmp_path / "ds")
    first = load_or_build(spark, path, build)
    second = load_or_build(spark, path, build)
    assert len(calls) == 1
    assert sorted(r["twice"] for r in second.collect()) == [0, 2, 4, 6, 8] == sorted(r["twice"] for r in first.collect())


def test_load_or_build_rebuilds_an_unfinished_write(spark, tmp_path):
    path = tmp_path / "ds"
    spark.range(3).write.parquet(str(path))
    os.remove(path / "_SUCCESS")
    out = load_or_build(spark, str(path), lambda: spark.range(7))
    assert out.count() == 7


def test_load_or_build_keeps_the_unfinished_files(spark, tmp_path):
    path = tmp_path / "ds"
    spark.range(3).write.parquet(str(path))
    os.remove(path / "_SUCCESS")
    before = sorted(p.name for p in path.iterdir())
    assert load_or_build(spark, str(path), lambda: spark.range(7)).count() == 7
    assert load_or_build(spark, str(path), lambda: spark.range(9)).count() == 7  # the finished attempt is reused
    assert all((path / name).exists() for name in before)
