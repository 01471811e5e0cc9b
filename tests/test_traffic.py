import datetime as dt

from pyspark.sql import functions as F

from tarmac.operators import traffic
from tarmac.plans import congestion


def T(s):
    return dt.datetime.fromisoformat(s)


def test_rolling_window_counts_previous_bins(spark):
    dense = spark.createDataFrame([("A", "arrival", i, n) for i, n in enumerate([2, 0, 3, 1])],
                                  "airport string, direction string, bin long, n long")
    got = [r["prev_30"] for r in traffic.rolling_sums(dense, (10, 30)).orderBy("bin").collect()]
    assert got == [None, 2, 2, 3]
    got10 = [r["prev_10"] for r in traffic.rolling_sums(dense, (10,)).orderBy("bin").collect()]
    assert got10 == [None, 2, 0, 3]


def test_sparse_previous_bins(spark):
    counts = spark.createDataFrame([("A", 32, 2), ("A", 80, 1)], "airport string, bin long, n long")
    assert [r["prev4"] for r in traffic.sparse_previous(counts).orderBy("bin").collect()] == [0, 2]


def test_densify_spans_both_directions(spark):
    counts = spark.createDataFrame([("A", "arrival", 10, 1), ("A", "departure", 13, 2)],
                                   "airport string, direction string, bin long, n long")
    d = traffic.densify(counts).collect()
    assert len(d) == 8 and sum(r["n"] for r in d) == 3


def test_densify_fills_gaps_without_a_join(spark):
    counts = spark.createDataFrame([("A", "arrival", 10, 1), ("A", "departure", 10, 4), ("A", "departure", 13, 2), ("B", "arrival", 5, 3),
                                    ("B", "arrival", 6, 1)], "airport string, direction string, bin long, n long")
    dense = traffic.densify(counts)
    assert "Join" not in dense._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, dense.collect())) == [
        *[("A", "arrival", b, n) for b, n in zip(range(10, 14), (1, 0, 0, 0))],
        *[("A", "departure", b, n) for b, n in zip(range(10, 14), (4, 0, 0, 2))],
        ("B", "arrival", 5, 3), ("B", "arrival", 6, 1), ("B", "departure", 5, 0), ("B", "departure", 6, 0)]
    # Departures count towards the span even where only arrivals are asked for.
    assert sorted(r["bin"] for r in traffic.densify(counts, ("arrival",)).where("airport = 'A'").collect()) == [10, 11, 12, 13]


def test_dense_counts_of_odd_legs(spark):
    at = T("2025-01-01 10:00:00")
    legs = spark.createDataFrame([("a", "X", "Y", at, at), ("a", "X", "Y", at, at), (None, "X", "Y", at, at), ("b", None, "Y", at, None),
                                  ("c", "X", None, None, at)],
                                 "FlightLegUtcId string, ActualArrivalAirport string, DepartureAirport string, SIBT timestamp, SOBT timestamp")
    dense = traffic.densify(traffic.counts_per_bin(legs))
    assert sorted((r["airport"], r["direction"], r["n"]) for r in dense.collect()) == [
        ("X", "arrival", 1), ("X", "departure", 0), ("Y", "arrival", 0), ("Y", "departure", 1)]
    assert traffic.densify(traffic.counts_per_bin(legs.limit(0))).count() == 0


def test_spacing_example(spark):
    df = spark.createDataFrame([("a", T("2025-01-01 10:00:00")), ("b", T("2025-01-01 10:00:00")),
                                ("c", T("2025-01-01 10:05:00")), ("d", T("2025-01-01 14:00:00")),
                                ("e", T("2025-01-02 00:30:00"))], "k string, SIBT timestamp")
    p = congestion.previous_time(df, "SIBT", "k")
    got = {r["k"]: r["s"] for r in p.select("k", congestion.spacing_minutes("_prev", "SIBT").alias("s")).collect()}
    assert got == {"a": None, "b": 0.1, "c": 5.0, "d": 180.0, "e": 180.0}


def test_traffic_matches_pandas(spark, sf001):
    import pandas as pd
    got = congestion.traffic_per_bin(spark, sf001).toPandas()
    legs = spark.read.parquet(f"{sf001}/legs.parquet").toPandas()
    arr = legs.dropna(subset=["SIBT", "ActualArrivalAirport"]).assign(
        airport=lambda d: d.ActualArrivalAirport, direction="arrival", b=lambda d: d.SIBT.dt.floor("15min"))
    want = arr.groupby(["airport", "b"]).FlightLegUtcId.nunique()
    g = got[got.direction == "arrival"].set_index(["airport", "bin_start"]).n
    g.index = g.index.set_levels([g.index.levels[0], pd.to_datetime(g.index.levels[1], utc=True)])
    want.index = want.index.set_levels([want.index.levels[0], pd.to_datetime(want.index.levels[1], utc=True)])
    assert (g.reindex(want.index) == want).all()
    assert g.sum() == want.sum()
