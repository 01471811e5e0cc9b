"""Report decoding on hand-worked reports (the reports are made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions.decode import METAR_FEATURES, decode_metar, decode_taf_at

METARS = [
    "EHAM 011025Z 24010G25KT 9999 FEW020 BKN040 12/08 Q1013 NOSIG",
    "KJFK 011051Z 05008MPS 1/2SM +TSRA FG VV002 M02/M05 A2992 RMK AO2",
    "EHAM 011055Z VRB02KT CAVOK 15/10 Q1020",
    "   ",
    None,
]


def _decode(spark):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(METARS)], "i int, r string")
    feats = decode_metar(F.col("r"))
    rows = df.select("i", *[feats[k].alias(k) for k in METAR_FEATURES]).orderBy("i").collect()
    return [r.asDict() for r in rows]


def test_metar_wind_visibility_clouds_temperature(spark):
    a, b, c, blank, null = _decode(spark)
    assert (a["wind_speed"], a["wind_gust"], a["wind_compass"], a["wind_shear"]) == (10.0, 25.0, "WSW", False)
    assert (a["visibility_distance"], a["visibility_cavok"]) == (10000.0, False)
    assert (a["clouds_height"], a["clouds_amount"], a["clouds_vertical_visibility"], a["clouds"]) == (
        2000.0, 2.0, None, True)
    assert (a["temperature_temperature"], a["temperature_dewpoint"], a["pressure"]) == (12.0, 8.0, 1013.0)
    assert not any(a[k] for k in ("precipitation", "obscuration", "thunderstorms", "fog", "showers"))

    assert b["wind_speed"] == pytest.approx(8 * 1.943844) and b["wind_compass"] == "NE"
    assert b["visibility_distance"] == pytest.approx(1609.34 / 2)
    assert (b["clouds_height"], b["clouds_vertical_visibility"], b["clouds"]) == (None, 200.0, True)
    assert (b["temperature_temperature"], b["temperature_dewpoint"]) == (-2.0, -5.0)
    assert b["pressure"] == pytest.approx(29.92 * 33.8639)
    assert (b["precipitation"], b["obscuration"], b["thunderstorms"], b["fog"]) == (True, True, True, True)
    assert (b["showers"], b["snow"], b["freezing"], b["hail"]) == (False, False, False, False)

    assert (c["wind_speed"], c["wind_compass"]) == (2.0, "VRB")
    assert (c["visibility_distance"], c["visibility_cavok"], c["clouds"]) == (10000.0, True, False)

    for empty in (blank, null):
        assert all(empty[k] is None for k in METAR_FEATURES)


TAF = ("TAF EHAM 011100Z 0112/0218 24010KT 9999 SCT030 BECMG 0114/0116 30015KT 6000 BKN015 "
       "TEMPO 0118/0122 3000 SHRA FM020300 32020KT 8000 OVC008")


@pytest.mark.parametrize("at,expected", [
    (dt.datetime(2025, 3, 1, 13, 0), (10.0, 10000.0, 3000.0)),   # base group only
    (dt.datetime(2025, 3, 1, 17, 0), (15.0, 6000.0, 1500.0)),    # after the BECMG period; TEMPO ignored
    (dt.datetime(2025, 3, 2, 4, 0), (20.0, 8000.0, 800.0)),      # after the FM time
    (dt.datetime(2025, 3, 2, 19, 0), (None, None, None)),        # after the validity period
])
def test_taf_prevailing_values(spark, at, expected):
    df = spark.createDataFrame([(TAF, at)], "r string, at timestamp")
    f = decode_taf_at(F.col("r"), F.col("at"))
    row = df.select(f["wind_speed"].alias("w"), f["visibility_distance"].alias("v"),
                    f["clouds_height"].alias("c")).first()
    assert (row["w"], row["v"], row["c"]) == expected


def _phenomena_and_pressure(spark, report):
    from tarmac.functions.decode import decode_metar
    df = spark.createDataFrame([(report,)], "r string")
    features = decode_metar(F.col("r"))
    return df.select(features["obscuration"].alias("obscuration"), features["pressure"].alias("pressure")).first()


def test_station_name_is_no_weather_and_the_end_sign_no_part_of_a_group(spark):
    assert tuple(_phenomena_and_pressure(spark, "VAPO 011030Z 24010KT 9999 12/08 Q1010=")) == (False, 1010.0)
    assert _phenomena_and_pressure(spark, "VAPO 011030Z 24010KT 0300 FG 12/08 Q1010")["pressure"] == 1010.0


def test_from_group_replaces_earlier_conditions(spark):
    from tarmac.functions.decode import decode_taf_at
    df = spark.createDataFrame([("TAF EABC 010500Z 0106/0212 24010KT 3000 OVC005 FM011500 20008KT CAVOK",)], "r string")
    at = lambda hour: df.select(*[v.alias(k) for k, v in decode_taf_at(F.col("r"), F.to_timestamp(F.lit(f"2025-03-01 {hour}:00:00"))).items()]).first()
    assert tuple(at(10)) == (10.0, 3000.0, 500.0)
    assert tuple(at(16)) == (8.0, 10000.0, None)


@pytest.mark.parametrize("group,miles", [("10SM", 10), ("P6SM", 6), ("1/2SM", 0.5), ("1 1/2SM", 1.5), ("M1/4SM", 0.25), ("", None)])
def test_visibility_in_miles(spark, group, miles):
    at = F.lit(dt.datetime(2025, 3, 1, 13, 0))
    report, forecast = F.lit(f"KABC 011051Z 05008KT {group} FEW020"), F.lit(f"TAF KABC 011100Z 0112/0218 24010KT {group} SCT030")
    found = spark.range(1).select(decode_metar(report)["visibility_distance"], decode_taf_at(forecast, at)["visibility_distance"]).first()
    assert list(found) == [None, None] if miles is None else list(found) == pytest.approx([miles * 1609.34] * 2)
