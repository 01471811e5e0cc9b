import datetime as dt

from pyspark.sql import functions as F

from comparison import assert_frames_equal, duck
from tarmac.functions.text import observation_token
from tarmac.functions.timecols import observation_time
from tarmac.plans import observations as O


def T(s):
    return dt.datetime.fromisoformat(s)


def test_token_rejects_standard_z_form(spark):
    df = spark.createDataFrame([("EHAM 011025 24010KT",), ("EHAM 011025Z 24010KT",)], "r string")
    got = [r[0] for r in df.select(observation_token("r")).collect()]
    assert got == ["011025", None]
    got_z = [r[0] for r in df.select(observation_token("r", allow_z=True)).collect()]
    assert got_z == ["011025", "011025"]


def test_observation_time_month_rollover(spark):
    df = spark.createDataFrame([("312355", T("2025-02-01 00:02:00")), ("160005", T("2025-01-15 23:59:00"))],
                               "tok string, ing timestamp")
    got = [r[0] for r in df.select(observation_time("tok", "ing")).collect()]
    assert got == [T("2025-01-31 23:55:00"), T("2025-01-16 00:05:00")]


def _match(spark, flights, obs):
    f = spark.createDataFrame(flights, "flight_key_id string, airport string, ata timestamp")
    o = spark.createDataFrame(obs, "airport string, report string, ingest_time timestamp, obs_time timestamp")
    return {r["flight_key_id"]: r for r in O.match_observations(f, o).collect()}


def test_nearest_per_offset(spark):
    obs = [("AAA", f"r{t}", T(f"2025-01-01 {t}:00"), T(f"2025-01-01 {t}:00")) for t in ("10:59", "11:25", "11:55", "12:01")]
    r = _match(spark, [("f1", "AAA", T("2025-01-01 12:00:00"))], obs)["f1"]
    assert r["t0_report"] == "r11:55" and r["t0_target_diff_minutes"] == 5 and r["t0_ata_diff_minutes"] == 5
    assert r["t30_report"] == "r11:25" and r["t30_target_diff_minutes"] == 5 and r["t30_ata_diff_minutes"] == 35


def test_window_edge_and_unmatched(spark):
    obs = [("AAA", "edge", T("2025-01-01 11:00:00"), T("2025-01-01 11:00:00"))]
    got = _match(spark, [("f1", "AAA", T("2025-01-01 12:00:00")), ("f2", "BBB", T("2025-01-01 12:00:00")),
                         ("f3", "AAA", None)], obs)
    assert got["f1"]["has_t0_report"] == 1 and got["f1"]["has_t30_report"] == 1
    assert got["f2"]["has_t0_report"] == 0 and got["f2"]["t0_report"] is None
    assert got["f3"]["has_t0_report"] == 0


def test_truncated_versus_rounded_minutes(spark):
    obs = [("AAA", "x", T("2025-01-01 11:55:00"), T("2025-01-01 11:55:00"))]
    r = _match(spark, [("f1", "AAA", T("2025-01-01 12:00:40"))], obs)["f1"]
    assert r["t0_ata_diff_minutes"] == 5
    flights = spark.createDataFrame([("f1", "AAA", T("2025-01-01 12:00:40"))], "flight_key_id string, airport string, ata timestamp")
    archive = spark.createDataFrame([("XAAA", "2025-01-01 11:55", "x"), ("XAAA", "bad", "y")], "station string, valid string, metar string")
    airports = spark.createDataFrame([("AAA", "XAAA", 0.0, 0.0, T("2000-01-01 00:00:00"), T("9999-12-31 00:00:00"))],
                                     "IataAirportCode string, IcaoAirportCode string, Latitude double, Longitude double, DateFrom timestamp, DateUntil timestamp")
    a = O.match_archive(flights, archive, airports).collect()[0]
    assert a["ata_diff_minutes"] == 6 and a["has_report"] == 1


def test_ties_prefer_earlier_observation_then_later_receipt(spark):
    obs = [("AAA", "late", T("2025-01-01 12:10:00"), T("2025-01-01 11:50:00")),
           ("AAA", "early", T("2025-01-01 12:05:00"), T("2025-01-01 11:50:00")),
           ("AAA", "after", T("2025-01-01 12:05:00"), T("2025-01-01 11:50:00"))]
    r = _match(spark, [("f1", "AAA", T("2025-01-01 12:00:00"))], obs)["f1"]
    assert r["t0_report"] == "late"


def test_primary_match_equals_sql(spark, sf001):
    got = O.primary_observation_match(spark, sf001).toPandas()
    want = duck(sf001, O.PRIMARY_OBSERVATION_MATCH_SQL)
    assert_frames_equal(got, want, "flight_key_id")
    assert got["flight_key_id"].is_unique


def test_archive_match_equals_sql(spark, sf001):
    got = O.archive_observation_match(spark, sf001).toPandas()
    want = duck(sf001, O.ARCHIVE_OBSERVATION_MATCH_SQL)
    assert_frames_equal(got, want, "flight_key_id")


def test_primary_match_on_odd_rows(spark, odd):
    got = O.primary_observation_match(spark, odd).toPandas()
    want = duck(odd, O.PRIMARY_OBSERVATION_MATCH_SQL)
    assert_frames_equal(got, want, "flight_key_id")


def test_match_does_not_use_nested_loop(spark, sf001):
    plan = O.primary_observation_match(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
