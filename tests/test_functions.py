import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions import fuel, text, weathercols


def one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_normalize_metar(spark):
    assert one(spark, ["EHAM 011025Z  24010kt", None], "r string", text.normalize_metar("r")) == [
        "EHAM 011025 24010KT", None]


def test_normalize_taf(spark):
    got = one(spark, ["taf EHAM 011100Z 0112/0218 24010KT", "TAF AMD EHAM 011100Z 0112/0218"], "r string",
              text.normalize_taf("r"))
    assert got == ["EHAM 0112/0218 24010KT", "AMD EHAM 011100Z 0112/0218"]


def test_taf_prefix(spark):
    assert one(spark, ["EHAM 0112", "TAF EHAM", None], "r string", text.ensure_taf_prefix("r")) == [
        "TAF EHAM 0112", "TAF EHAM", None]


def test_flight_key_pads_and_nulls(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1), "KL", 123, "LHR"), (dt.date(2024, 3, 1), "KL", None, "LHR"),
                                (dt.date(2024, 3, 1), "KL", 12345, "LHR")], "d date, c string, n long, o string")
    got = [r[0] for r in df.select(text.flight_key("d", "c", "n", "o")).collect()]
    assert got == ["2024-03-01|KL|0123||LHR", None, "2024-03-01|KL|12345||LHR"]


def test_sentinels(spark):
    got = one(spark, ["NULL", "None", "NaN", "", "  ", "18R", "null"], "r string", text.null_if_sentinel("r"))
    assert got == [None, None, None, None, None, "18R", "null"]


def test_runway_heading(spark):
    assert one(spark, ["18R", "06", "6L", None], "r string", weathercols.runway_heading("r")) == [180, 60, None, None]


def test_wind_components(spark):
    df = spark.createDataFrame([(20.0, 270.0, 180)], "s double, d double, h int")
    c = weathercols.wind_components("s", "d", "h")
    r = df.select(c["headwind"], c["crosswind"], c["abs_crosswind"]).first()
    assert abs(r[0]) < 1e-9 and r[1] == pytest.approx(20.0) and r[2] == pytest.approx(20.0)


def test_visibility(spark):
    assert one(spark, ["10SM", "9999", "1/2SM", "P6SM", None], "r string", weathercols.visibility_metres("r")) == [
        pytest.approx(16093.4), 9999.0, None, None, None]


def test_distance_band(spark):
    df = spark.createDataFrame([(0.0,), (500.0,), (501.0,), (-1.0,), (None,)], "d double")
    got = [tuple(r) for r in df.select(weathercols.distance_band_index("d").alias("i")).select(
        "i", weathercols.distance_band_label("i")).collect()]
    assert got[:3] == [(0, "0-500 nm"), (0, "0-500 nm"), (1, "500-1000 nm")] and got[3][0] is None and got[4][0] is None


def test_wind_category(spark):
    got = one(spark, [None, 5.0, 10.0, 19.9, 20.0], "s double", weathercols.wind_category("s"))
    assert got == ["Unknown", "Calm (<10kt)", "Moderate (10-20kt)", "Moderate (10-20kt)", "Strong (>=20kt)"]


def test_fuel_reason_rules(spark):
    df = spark.createDataFrame([(None, 600, 100, 0), (250, 600, 100, 20)],
                               "AdditionalFuelWeightOPN long, AdditionalFuelDurationSecondsReasonOPN long, "
                               "ContingencyFuel long, ContingencyDurationSeconds long")
    c = fuel.reason_components()
    got = [tuple(r) for r in df.select(c["opn_weight"], c["opn_duration_min"], fuel.holding_fuel_rate()).collect()]
    assert got == [(0, 0.0, None), (250, 10.0, 5.0)]
