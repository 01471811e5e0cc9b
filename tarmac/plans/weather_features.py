"""Decoded weather features and their relation to delay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import config
from tarmac.functions.decode import body_words, decode_metar, decode_taf_at, place_features
from tarmac.functions.weathercols import wind_category
from tarmac.operators import stats, traffic
from tarmac.functions.timecols import bin_index
from tarmac.plans.legs import dedupe_legs
from tarmac.plans.weather_quality import flights_with_sources, hub_arrival_matches
from tarmac.sources.tables import table

REPORT_COLUMNS = ("t0_report", "t30_report", "archive_t0_report", "archive_t30_report")
# Phenomena counted at T0 and T30.
PREVALENCE = ("precipitation", "obscuration", "thunderstorms", "freezing", "showers", "snow", "ice", "hail", "fog",
              "clouds", "visibility_cavok")
# Phenomena whose presence at T0 marks adverse weather.
ADVERSE = PREVALENCE[:10]
NUMERIC_METAR = ("wind_speed", "wind_gust", "visibility_distance", "clouds_height", "clouds_amount",
                 "clouds_vertical_visibility", "temperature_temperature", "temperature_dewpoint", "pressure")
DELAY_MEASURES = {"touchdown": "touchdown_delay_min", "arrival": "ArrivalDelayDifference",
                  "departure": "DepartureDelayDifference", "block": "BlockDelayDifference"}


def decode_reports(df: DataFrame, report_cols=REPORT_COLUMNS) -> DataFrame:
    """Add the 23 decoded features for each report column present, prefixed by its name."""
    out = df
    for c in report_cols:
        if c in out.columns:
            out = out.withColumn("_words", body_words(F.col(c)))
            out = place_features(out, c, decode_metar(F.col(c), F.col("_words"))).drop("_words")
    return out


def metar_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every in-scope flight's matched reports from both providers, decoded."""
    return decode_reports(flights_with_sources(spark, root))


def decoded_hub_arrivals(spark: SparkSession, root: str, hub: str = config.HUB) -> DataFrame:
    """Hub arrivals with decoded T0/T30 primary reports and the legs' delay columns."""
    m = decode_reports(hub_arrival_matches(spark, root, hub), ("t0_report", "t30_report"))
    legs = dedupe_legs(table(spark, root, "legs")).select(
        F.col("FlightLegUtcId").alias("flight_key_id"), "ArrivalDelayDifference", "DepartureDelayDifference",
        "BlockDelayDifference", "SIBT")
    return m.join(legs, "flight_key_id", "left")


def phenomenon_prevalence(spark: SparkSession, root: str) -> DataFrame:
    df = decode_reports(primary_matches(spark, root), ("t0_report", "t30_report"))
    structs = []
    for k in ("t0", "t30"):
        for p in PREVALENCE:
            structs.append(F.struct(F.lit(k).alias("target"), F.lit(p).alias("phenomenon"),
                                    F.count_if(F.col(f"{k}_{p}")).alias("n")))
    row = df.agg(F.count("*").alias("_total"), *[s.alias(f"_s{i}") for i, s in enumerate(structs)])
    long = row.select("_total", F.inline(F.array(*[F.col(f"_s{i}") for i in range(len(structs))])))
    return long.select("target", "phenomenon", "n",
                       F.try_divide(F.col("n").cast("double"), F.col("_total").cast("double")).alias("share"))


def primary_matches(spark: SparkSession, root: str) -> DataFrame:
    from tarmac.plans.observations import primary_observation_match
    return primary_observation_match(spark, root)


def adverse_flag(prefix: str = "t0", flags=ADVERSE) -> F.Column:
    """Three-valued OR of the phenomenon flags: true if any is true, null if none is true and one is null."""
    return reduce(lambda a, b: a | b, [F.col(f"{prefix}_{f}") for f in flags], F.lit(False))


def delay_by_adverse_weather(spark: SparkSession, root: str, hub: str = config.HUB) -> DataFrame:
    """Per delay measure and weather group (adverse, not_adverse, unknown): counts, mean, median, spread, shares.

    The four measures are unpivoted in-task, so one aggregation over
    (measure, group) reads the decoded arrivals once.
    """
    df = decoded_hub_arrivals(spark, root, hub).withColumn("adverse", adverse_flag())
    grp = F.when(F.col("adverse").isNull(), "unknown").when(F.col("adverse"), "adverse").otherwise("not_adverse")
    long = df.select(grp.alias("group"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(col).cast("double").alias("v"))
        for name, col in DELAY_MEASURES.items()])))
    v = F.col("v")
    out = long.groupBy("measure", "group").agg(
        F.count("*").alias("rows"), F.count(v).alias("n"), F.avg(v).alias("mean"), F.median(v).alias("median"),
        F.stddev_pop(v).alias("std"),
        F.try_divide(F.count_if(v > 0).cast("double"), F.count(v).cast("double")).alias("positive_share"),
        F.try_divide(F.count_if(v > 0).cast("double"), F.count("*").cast("double")).alias("positive_share_all"))
    return out.select("measure", "group", "rows", "n", "mean", "median", "std", "positive_share", "positive_share_all")


def delay_by_phenomenon(spark: SparkSession, root: str, hub: str = config.HUB) -> DataFrame:
    df = decoded_hub_arrivals(spark, root, hub)
    d = F.col("touchdown_delay_min").cast("double")
    structs = []
    for p in PREVALENCE:
        flag = F.col(f"t0_{p}")
        structs.append(F.struct(F.lit(p).alias("phenomenon"), F.count_if(flag).alias("n"),
                                F.avg(F.when(flag, d)).alias("mean_delay_with"),
                                F.avg(F.when(~flag, d)).alias("mean_delay_without")))
    row = df.agg(F.count("*").alias("_total"), *[s.alias(f"_s{i}") for i, s in enumerate(structs)])
    long = row.select("_total", F.inline(F.array(*[F.col(f"_s{i}") for i in range(len(structs))])))
    return long.select("phenomenon", "n", F.try_divide(F.col("n").cast("double"), F.col("_total").cast("double")).alias(
        "share"), "mean_delay_with", "mean_delay_without")


def provider_feature_distributions(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Per provider (T0 reports) and numeric feature: mean and a 50-bin histogram on its own range."""
    df = decode_reports(flights_with_sources(spark, root), ("t0_report", "archive_t0_report"))
    cols = []
    for provider, prefix in (("primary", "t0"), ("archive", "archive_t0")):
        for f in NUMERIC_METAR:
            cols.append(F.struct(F.lit(provider).alias("provider"), F.lit(f).alias("feature"),
                                 F.col(f"{prefix}_{f}").cast("double").alias("value")))
    long = df.select(F.inline(F.array(*cols))).where(F.col("value").isNotNull())
    hist = stats.grouped_histogram(long, ["provider", "feature"], "value", bins, extra={"mean": F.avg("value")})
    return hist.select("provider", "feature", "mean", "bin", "lower", "upper", "n")


def forecast_observed(spark: SparkSession, root: str) -> DataFrame:
    """Flights with the planning-time forecast decoded at arrival and the T0 observation decoded."""
    from tarmac.plans.forecasts import planning_match_frame
    taf = planning_match_frame(spark, root)
    sched = table(spark, root, "flight_schedule").select(
        F.col("FlightLegUtcId").alias("flight_leg_key"),
        F.coalesce("ActualArrivalTimeUtc", "ScheduledArrivalTimeUtc").alias("arrival_time"))
    taf = taf.join(sched, "flight_leg_key", "left")
    fc = decode_taf_at(F.col("taf_report"), F.col("arrival_time"))
    taf = taf.select("flight_leg_key", "flight_key_id", "arrival_time", "taf_report",
                     *[v.alias(f"taf_{k}") for k, v in fc.items()])
    obs = decode_reports(primary_matches(spark, root), ("t0_report",)).withColumnRenamed(
        "flight_key_id", "flight_leg_key")
    return taf.join(obs.select("flight_leg_key", "t0_wind_speed", "t0_visibility_distance", "t0_clouds_height"),
                    "flight_leg_key", "inner")


def taf_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each flight's planning-time primary forecast and vendor forecast, decoded at arrival time."""
    from tarmac.plans.forecasts import planning_match_frame, vendor_forecast_keys
    taf = planning_match_frame(spark, root)
    sched = table(spark, root, "flight_schedule").select(
        F.col("FlightLegUtcId").alias("flight_leg_key"),
        F.coalesce("ActualArrivalTimeUtc", "ScheduledArrivalTimeUtc").alias("arrival_time"))
    vendor = vendor_forecast_keys(table(spark, root, "vendor_forecasts")).where(F.col("_vkey").isNotNull())
    j = taf.join(sched, "flight_leg_key", "left").join(vendor, F.col("flight_key_id") == F.col("_vkey"), "left")
    p = decode_taf_at(F.col("taf_report"), F.col("arrival_time"))
    v = decode_taf_at(F.col("vendor_taf_report"), F.col("arrival_time"))
    return j.select("flight_key_id", "arrival_time", "taf_report", *[c.alias(f"taf_{k}") for k, c in p.items()],
                    "vendor_taf_report", *[c.alias(f"vendor_{k}") for k, c in v.items()])


def forecast_error(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Forecast against observed wind speed, visibility and cloud height: r, bias, MAE and an error histogram."""
    df = forecast_observed(spark, root)
    pairs = {"wind_speed": ("taf_wind_speed", "t0_wind_speed"),
             "visibility_distance": ("taf_visibility_distance", "t0_visibility_distance"),
             "clouds_height": ("taf_clouds_height", "t0_clouds_height")}
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("feature"), F.col(f).alias("forecast"), F.col(o).alias("observed"))
        for k, (f, o) in pairs.items()]))).where(F.col("forecast").isNotNull() & F.col("observed").isNotNull())
    long = long.withColumn("value", F.col("forecast") - F.col("observed"))
    # The summary statistics come from the histogram's range pass, so the matched flights are read twice, not three
    # times (the range must be known before the bins are counted).
    summary = {"n_rows": F.count("*"), "correlation": stats.safe_corr(F.col("forecast"), F.col("observed")),
               "bias": F.avg("value"), "mae": F.avg(F.abs("value"))}
    hist = stats.grouped_histogram(long, ["feature"], "value", bins, extra=summary)
    return hist.groupBy("feature", F.col("n_rows").alias("n"), "correlation", "bias", "mae").agg(
        F.array_sort(F.collect_list(F.struct("bin", "lower", "upper", "n"))).alias("error_histogram"))


def delay_by_wind_and_traffic(spark: SparkSession, root: str, hub: str = config.HUB) -> DataFrame:
    """Mean touchdown delay by T0 wind category and arrival-traffic quintile, pivoted."""
    m = hub_arrival_matches(spark, root, hub).where(F.col("touchdown_delay_min").isNotNull())
    wpat = r"^(\d{3}|VRB)(\d{2,3})(G\d{2,3})?KT$"
    words = F.split(F.trim(F.regexp_replace("t0_report", r"\s+", " ")), " ")
    first = F.try_element_at(F.filter(words, lambda w: w.rlike(wpat)), F.lit(1))
    speed = F.nullif(F.regexp_extract(first, wpat, 2), F.lit("")).cast("double")
    legs = table(spark, root, "legs")
    sibt = dedupe_legs(legs).select(F.col("FlightLegUtcId").alias("flight_key_id"), bin_index("SIBT").alias("bin"))
    counts = traffic.counts_per_bin(legs).where((F.col("direction") == "arrival") & (F.col("airport") == hub))
    sparse = traffic.sparse_previous(counts.select("airport", "bin", "n"), 4).select("bin", "prev4")
    df = m.join(sibt, "flight_key_id", "left").join(sparse, "bin", "left").withColumns({
        "wind_category": wind_category(speed), "traffic": F.coalesce("prev4", F.lit(0)).cast("double")})
    # Only the four quintile edges reach the driver; they come back as literals.
    edges = df.agg(F.percentile("traffic", [0.2, 0.4, 0.6, 0.8]).alias("_e")).first()["_e"] or []
    bucket = F.lit(1)
    for e in edges:
        bucket = bucket + F.when(F.col("traffic") > F.lit(float(e)), 1).otherwise(0)
    df = df.withColumn("quintile", F.concat(F.lit("q"), bucket.cast("string")))
    cats = ["Unknown", "Calm (<10kt)", "Moderate (10-20kt)", "Strong (>=20kt)"]
    piv = df.groupBy("wind_category").pivot("quintile", ["q1", "q2", "q3", "q4", "q5"]).agg(
        F.avg("touchdown_delay_min"))
    grid = spark.createDataFrame([(c,) for c in cats], "wind_category string")
    return grid.join(piv, "wind_category", "left").select("wind_category", *[F.col(q).cast("double") for q in
                                                                             ("q1", "q2", "q3", "q4", "q5")])


def _delay_by_wind_and_traffic_sql() -> str:
    from tarmac.plans.congestion import SPARSE_ARRIVAL_TRAFFIC_SQL
    from tarmac.plans.legs import LEG_ORDER_SQL
    from tarmac.plans.weather_quality import _with_primary_match
    wind = r"(\d{3}|VRB)(\d{2,3})(G\d{2,3})?KT"
    return _with_primary_match(r"""
, sp AS (""" + SPARSE_ARRIVAL_TRAFFIC_SQL + r"""),
dl AS (SELECT * FROM (SELECT FlightLegUtcId, SIBT,
                             row_number() OVER (PARTITION BY FlightLegUtcId ORDER BY """ + LEG_ORDER_SQL + r""") AS rn
                      FROM legs) WHERE rn = 1),
h AS (
  SELECT date_sub('minute', s.EstimatedTouchDownTimeUtc, s.ActualTouchDownTimeUtc) AS d,
         CAST(nullif(regexp_extract(list_filter(string_split(trim(regexp_replace(m.t0_report, '\s+', ' ', 'g')), ' '),
                                                lambda w: regexp_full_match(w, '""" + wind + r"""'))[1],
                                    '^""" + wind + r"""$', 2), '') AS DOUBLE) AS speed,
         CAST(coalesce(sp.prev4, 0) AS DOUBLE) AS traffic
  FROM m JOIN flight_schedule s ON s.FlightLegUtcId = m.flight_key_id
  LEFT JOIN dl ON dl.FlightLegUtcId = m.flight_key_id
  LEFT JOIN sp ON sp.airport = 'LHI' AND sp.bin_start = to_timestamp(floor(epoch(dl.SIBT) / 900) * 900)
  WHERE s.ArrivalAirport = 'LHI'
    AND date_sub('minute', s.EstimatedTouchDownTimeUtc, s.ActualTouchDownTimeUtc) IS NOT NULL),
e AS (SELECT quantile_cont(traffic, [0.2, 0.4, 0.6, 0.8]) AS e FROM h),
q AS (SELECT d, CASE WHEN speed IS NULL THEN 'Unknown' WHEN speed < 10 THEN 'Calm (<10kt)'
                     WHEN speed < 20 THEN 'Moderate (10-20kt)' ELSE 'Strong (>=20kt)' END AS wind_category,
             1 + CAST(traffic > e[1] AS INT) + CAST(traffic > e[2] AS INT) + CAST(traffic > e[3] AS INT)
               + CAST(traffic > e[4] AS INT) AS b
      FROM h, e),
c AS (SELECT * FROM (VALUES ('Unknown'), ('Calm (<10kt)'), ('Moderate (10-20kt)'), ('Strong (>=20kt)')) t(wind_category))
SELECT c.wind_category, """ + ", ".join(
        f"CAST(avg(q.d) FILTER (WHERE q.b = {i}) AS DOUBLE) AS q{i}" for i in range(1, 6)) + r"""
FROM c LEFT JOIN q ON q.wind_category = c.wind_category GROUP BY c.wind_category
""")


# Reference SQL (DuckDB): mean touchdown delay by T0 wind category and arrival-traffic quintile.
DELAY_BY_WIND_AND_TRAFFIC_SQL = _delay_by_wind_and_traffic_sql()
