"""Provider comparison, coverage and weather datasets built on the observation matches."""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac import config
from tarmac.functions.text import normalize_metar
from tarmac.plans.observations import (
    icao_lookup, match_archive_offsets, primary_observation_match, scoped_schedule)
from tarmac.session import run_folder
from tarmac.sources.tables import table

OFFSETS = (0, 30)


def flights_with_sources(spark: SparkSession, root: str, start: dt.date = config.START, end: dt.date = config.END,
                         as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """One row per in-scope flight: primary T0/T30 matches, archive T0/T30 matches, arrival airport.

    Flights the archive job omits keep null archive flags.
    """
    prim = primary_observation_match(spark, root, start, end)
    sched = table(spark, root, "flight_schedule")
    flights = sched.select(F.col("FlightLegUtcId").alias("flight_key_id"), F.col("ArrivalAirport").alias("airport"),
                           F.col("ActualArrivalTimeUtc").alias("ata"))
    # One interval join for both offsets; each offset's pick becomes its own columns.
    a = match_archive_offsets(flights, table(spark, root, "station_archive"), table(spark, root, "airports"),
                              offsets=OFFSETS, as_of=as_of)
    out = prim.join(a.select("flight_key_id", *[c for k in OFFSETS for c in (
        F.col(f"t{k}.report").alias(f"archive_t{k}_report"),
        F.col(f"t{k}.obs_timestamp").alias(f"archive_t{k}_obs_timestamp"),
        F.col(f"t{k}.target_diff_minutes").alias(f"archive_t{k}_target_diff_minutes"),
        F.col(f"t{k}.ata_diff_minutes").alias(f"archive_t{k}_ata_diff_minutes"),
        F.col(f"t{k}.has_report").alias(f"has_archive_t{k}_report"))]), "flight_key_id", "left")
    airports = sched.select(F.col("FlightLegUtcId").alias("flight_key_id"), F.col("ArrivalAirport").alias("arrival_iata"))
    out = out.join(airports, "flight_key_id", "left")
    lk = icao_lookup(table(spark, root, "airports"), as_of)
    return out.join(lk, F.col("arrival_iata") == F.col("iata"), "left").drop("iata").withColumnRenamed(
        "icao", "arrival_icao")


def presence_columns(k: int) -> dict[str, F.Column]:
    p = (F.col(f"has_t{k}_report") == 1) & F.col(f"t{k}_report").isNotNull()
    a = F.coalesce(F.col(f"has_archive_t{k}_report") == 1, F.lit(False)) & F.col(f"archive_t{k}_report").isNotNull()
    eq = p & a & (normalize_metar(F.col(f"t{k}_report")) == normalize_metar(F.col(f"archive_t{k}_report")))
    return {"_p": p, "_a": a, "_eq": eq}


def quality_aggs(k: int) -> list[F.Column]:
    c = presence_columns(k)
    p, a, eq = c["_p"], c["_a"], c["_eq"]
    n = F.count("*")
    both = F.count_if(p & a)
    return [
        n.alias("num_records"),
        F.count_if(p).alias("num_primary_available"),
        F.count_if(a).alias("num_archive_available"),
        both.alias("num_both_present"),
        F.count_if(p & ~a).alias("num_only_primary"),
        F.count_if(~p & a).alias("num_only_archive"),
        F.count_if(~p & ~a).alias("num_both_missing"),
        F.count_if(eq).alias("num_reports_equal"),
        F.try_divide(F.count_if(p).cast("double"), n.cast("double")).alias("pct_primary_available"),
        F.try_divide(F.count_if(a).cast("double"), n.cast("double")).alias("pct_archive_available"),
        F.try_divide(F.count_if(eq).cast("double"), both.cast("double")).alias("pct_reports_equal_of_both_present"),
    ]


QUALITY_COLUMNS = ("num_records", "num_primary_available", "num_archive_available", "num_both_present",
                   "num_only_primary", "num_only_archive", "num_both_missing", "num_reports_equal",
                   "pct_primary_available", "pct_archive_available", "pct_reports_equal_of_both_present")


def observation_source_quality(spark: SparkSession, root: str) -> DataFrame:
    df = flights_with_sources(spark, root)
    # Both offsets in one pass over the joined flights: one struct per offset, then one row each.
    row = df.agg(*[F.struct(F.lit(f"t{k}").alias("target"), *quality_aggs(k)).alias(f"_t{k}") for k in OFFSETS])
    return row.select(F.inline(F.array(*[F.col(f"_t{k}") for k in OFFSETS]))).select("target", *QUALITY_COLUMNS)


def quality_by_airport(df: DataFrame, offset: int) -> DataFrame:
    icao = F.when(F.col("arrival_icao").isNull() | (F.trim("arrival_icao") == ""), F.lit("MISSING")).otherwise(
        F.col("arrival_icao"))
    g = df.withColumn("icao", icao).groupBy("icao").agg(
        F.min("arrival_iata").alias("_iata"), *quality_aggs(offset))
    g = g.withColumn("iata", F.when(F.col("icao") == "MISSING", F.lit("MISSING")).otherwise(
        F.coalesce(F.col("_iata"), F.lit("MISSING"))))
    return g.select("icao", "iata", *QUALITY_COLUMNS)


def observation_quality_by_airport(spark: SparkSession, root: str, offset: int = 0) -> DataFrame:
    return quality_by_airport(flights_with_sources(spark, root), offset).orderBy(
        F.col("num_records").desc(), F.col("icao").asc())


def observation_source_divergence(spark: SparkSession, root: str, offset: int = 0) -> DataFrame:
    q = quality_by_airport(flights_with_sources(spark, root), offset)
    pp = F.round(F.col("pct_primary_available") * 100, 1)
    ap = F.round(F.col("pct_archive_available") * 100, 1)
    out = q.select("icao", "num_records", pp.alias("primary_pct"), ap.alias("archive_pct"),
                   F.round(F.col("pct_reports_equal_of_both_present") * 100, 1).alias("equal_pct"))
    out = out.withColumn("gap_pct", F.round(F.abs(F.col("primary_pct") - F.col("archive_pct")), 1))
    return out.select("icao", "num_records", "primary_pct", "archive_pct", "gap_pct", "equal_pct").orderBy(
        F.col("gap_pct").desc_nulls_last(), F.col("icao"))


def observation_coverage(spark: SparkSession, root: str, hub: str = config.HUB) -> DataFrame:
    """Distinct flights and flights with a report, per scope (all, hub), provider and offset.

    One pass: the matched flights are reduced to one row per flight key with
    its scope and availability flags (a key counts as available when any of
    its rows has the report), then a single aggregate counts every
    combination and the counts are unpivoted into rows.
    """
    df = flights_with_sources(spark, root).where(F.col("flight_key_id").isNotNull())
    at_hub = F.coalesce(F.col("arrival_iata") == hub, F.lit(False))
    combos = [(scope, provider, k, fmt.format(k=k))
              for scope in ("all", "hub")
              for provider, fmt in (("primary", "has_t{k}_report"), ("archive", "has_archive_t{k}_report"))
              for k in OFFSETS]
    flags = {"_hub": at_hub}
    for scope, provider, k, col in combos:
        flag = F.coalesce(F.col(col) == 1, F.lit(False))
        flags[f"_{scope}_{provider}_{k}"] = flag & at_hub if scope == "hub" else flag
    per_key = df.groupBy("flight_key_id").agg(*[F.max(v).alias(n) for n, v in flags.items()])
    totals = per_key.agg(F.count("*").alias("_all"), F.count_if("_hub").alias("_hub_n"),
                         *[F.count_if(f"_{s}_{p}_{k}").alias(f"_{s}_{p}_{k}") for s, p, k, _ in combos])
    rows = [F.struct(F.lit(s).alias("scope"), F.lit(p).alias("provider"), F.lit(k).alias("offset_minutes"),
                     F.col("_all" if s == "all" else "_hub_n").alias("flights"), F.col(f"_{s}_{p}_{k}").alias("available"))
            for s, p, k, _ in combos]
    out = totals.select(F.inline(F.array(*rows)))
    return out.select("scope", "provider", "offset_minutes", "flights", "available",
                      (F.col("flights") - F.col("available")).alias("missing"),
                      F.try_divide(F.col("available").cast("double"), F.col("flights").cast("double")).alias("share"))


def same_report_rate(spark: SparkSession, root: str) -> DataFrame:
    m = primary_observation_match(spark, root)
    eq = F.col("t0_report").isNotNull() & F.col("t30_report").isNotNull() & (F.col("t0_report") == F.col("t30_report"))
    return m.agg(F.countDistinct("flight_key_id").alias("flights"), F.count_if(eq).alias("equal")).select(
        "flights", "equal", F.try_divide(F.col("equal").cast("double"), F.col("flights").cast("double")).alias("rate"))


def missing_weather_by_airport(spark: SparkSession, root: str, min_flights: int = 50, k: int = 20,
                               offset: int = 0) -> DataFrame:
    m = primary_observation_match(spark, root)
    sched = table(spark, root, "flight_schedule").select(F.col("FlightLegUtcId").alias("flight_key_id"),
                                                        F.col("ArrivalAirport").alias("airport"))
    g = m.join(sched, "flight_key_id", "left").groupBy("airport").agg(
        F.count("*").alias("flights"), F.count_if(F.col(f"has_t{offset}_report") == 1).alias("available"))
    g = g.where(F.col("flights") >= min_flights).withColumn(
        "missing_share", F.lit(1.0) - F.col("available") / F.col("flights"))
    return g.orderBy(F.col("missing_share").desc(), F.col("airport").asc()).limit(k).select(
        "airport", "flights", "available", "missing_share")


def hub_arrival_matches(spark: SparkSession, root: str, hub: str = config.HUB) -> DataFrame:
    """Primary matches of hub arrivals with their touchdown delay in whole minutes."""
    m = primary_observation_match(spark, root)
    sched = table(spark, root, "flight_schedule").select(
        F.col("FlightLegUtcId").alias("flight_key_id"), F.col("ArrivalAirport").alias("arrival_iata"),
        F.timestamp_diff("MINUTE", F.col("EstimatedTouchDownTimeUtc"), F.col("ActualTouchDownTimeUtc")).alias(
            "touchdown_delay_min"))
    return m.join(sched, "flight_key_id", "inner").where(F.col("arrival_iata") == hub)


def delay_by_cavok(spark: SparkSession, root: str, hub: str = config.HUB) -> DataFrame:
    df = hub_arrival_matches(spark, root, hub)
    grp = F.when(F.col("t0_report").isNull(), "unknown").when(F.col("t0_report").rlike(r"(?i)\bCAVOK\b"), "clear").otherwise(
        "other")
    d = F.col("touchdown_delay_min")
    g = df.groupBy(grp.alias("group")).agg(
        F.count("*").alias("n"), F.avg(d).alias("mean_delay"),
        F.try_divide(F.count_if(d > 0).cast("double"), F.count(d).cast("double")).alias("positive_share"))
    # Three group rows: the total over them is a window on a tiny frame.
    total = F.sum("n").over(Window.partitionBy())
    return g.select("group", "n", (F.col("n") / total).alias("share"), "mean_delay", "positive_share")


# ---------------------------------------------------------------- datasets

def join_cleaned_flights(weather: DataFrame, cleaned: DataFrame, key: str = "flight_key_id") -> DataFrame:
    """Inner join on the flight key; the weather side wins name clashes; one row per key."""
    wcols = set(weather.columns)
    c = cleaned.select(F.col("flight_leg_key").alias(key), *[F.col(x) for x in cleaned.columns
                                                           if x not in wcols and x != "flight_leg_key"])
    j = weather.join(c, key, "inner")
    w = Window.partitionBy(key).orderBy(*[F.col(x).asc_nulls_last() for x in (
        "fp_flight_plan_version", "fp_plan_time_utc") if x in j.columns])
    return j.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def observation_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleaned flights with primary and archive T0/T30 observations, written as the weather dataset."""
    from tarmac.plans.cleaning import cleaned_flights
    path = out or run_folder(spark, "observation_dataset", root)
    weather = flights_with_sources(spark, root)
    ds = join_cleaned_flights(weather, cleaned_flights(spark, root, 0))
    ds.write.parquet(path)
    return spark.read.parquet(path)


def write_snapshot(df: DataFrame, folder: str, version: str, start: dt.date, end: dt.date) -> DataFrame:
    """Versioned Parquet and CSV copies and a JSON metadata record; returns the metadata row."""
    spark = df.sparkSession
    t0 = time.perf_counter()
    base = f"{folder.rstrip('/')}/{version}"
    counter = Observation(f"snapshot_{version}")
    df.observe(counter, F.count(F.lit(1)).alias("rows")).write.parquet(f"{base}/parquet")
    rows = int(counter.get["rows"])
    spark.read.parquet(f"{base}/parquet").write.option("header", True).csv(f"{base}/csv")
    elapsed = time.perf_counter() - t0
    meta = spark.createDataFrame(
        [(version, start, end, rows, float(elapsed))],
        "version string, start_date date, end_date date, rows long, elapsed_seconds double")
    meta.coalesce(1).write.json(f"{base}/metadata")
    return meta


def weather_dataset_snapshot(spark: SparkSession, root: str, version: str = "v1", start: dt.date = config.START,
                             end: dt.date = config.END, out: str | None = None) -> DataFrame:
    folder = out or run_folder(spark, "snapshots", root)
    return write_snapshot(primary_observation_match(spark, root, start, end), folder, version, start, end)


def snapshot_metadata_json(row) -> str:
    return json.dumps({k: str(v) for k, v in row.asDict().items()})


def _with_primary_match(tail: str) -> str:
    from tarmac.plans.observations import PRIMARY_OBSERVATION_MATCH_SQL
    return "WITH m AS (" + PRIMARY_OBSERVATION_MATCH_SQL + ")\n" + tail


# Reference SQL (DuckDB): share of flights whose T0 and T30 primary reports are the same text.
SAME_REPORT_RATE_SQL = _with_primary_match(r"""
SELECT count(DISTINCT flight_key_id) AS flights,
       count(*) FILTER (WHERE t0_report IS NOT NULL AND t30_report IS NOT NULL AND t0_report = t30_report) AS equal,
       CAST(count(*) FILTER (WHERE t0_report IS NOT NULL AND t30_report IS NOT NULL AND t0_report = t30_report) AS DOUBLE)
         / nullif(count(DISTINCT flight_key_id), 0) AS rate
FROM m
""")

# Reference SQL (DuckDB): airports with the largest share of flights without a T0 report.
MISSING_WEATHER_BY_AIRPORT_SQL = _with_primary_match(r"""
, a AS (
  SELECT s.ArrivalAirport AS airport, count(*) AS flights, count(*) FILTER (WHERE m.has_t0_report = 1) AS available
  FROM m LEFT JOIN flight_schedule s ON s.FlightLegUtcId = m.flight_key_id GROUP BY 1
)
SELECT airport, flights, available, 1 - available / flights AS missing_share FROM a WHERE flights >= 50
ORDER BY missing_share DESC, airport LIMIT 20
""")

# Reference SQL (DuckDB): touchdown delay of hub arrivals by clear or other weather at T0.
DELAY_BY_CAVOK_SQL = _with_primary_match(r"""
, h AS (
  SELECT CASE WHEN m.t0_report IS NULL THEN 'unknown'
              WHEN regexp_matches(m.t0_report, '(?i)\bCAVOK\b') THEN 'clear' ELSE 'other' END AS "group",
         date_sub('minute', s.EstimatedTouchDownTimeUtc, s.ActualTouchDownTimeUtc) AS d
  FROM m JOIN flight_schedule s ON s.FlightLegUtcId = m.flight_key_id WHERE s.ArrivalAirport = 'LHI'
)
SELECT "group", count(*) AS n, count(*) / sum(count(*)) OVER () AS share, avg(d) AS mean_delay,
       CAST(count(*) FILTER (WHERE d > 0) AS DOUBLE) / nullif(count(d), 0) AS positive_share
FROM h GROUP BY 1
""")


def _norm_metar_sql(c: str) -> str:
    return f"upper(trim(regexp_replace(regexp_replace({c}, '\\b(\\d{{6}})Z\\b', '\\1'), '\\s+', ' ', 'g')))"


def _sources_sql() -> str:
    from tarmac.plans.observations import PRIMARY_OBSERVATION_MATCH_SQL, archive_match_sql
    return ("WITH m AS (" + PRIMARY_OBSERVATION_MATCH_SQL
            + "), a0 AS (" + archive_match_sql(0) + "), a30 AS (" + archive_match_sql(30) + r"""),
lk AS (
  SELECT IataAirportCode AS iata, min(IcaoAirportCode) AS icao FROM airports
  WHERE DateFrom <= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00' <= DateUntil
  GROUP BY 1
), s AS (
  SELECT m.*, a0.report AS archive_t0_report, a0.has_report AS has_archive_t0_report,
         a30.report AS archive_t30_report, a30.has_report AS has_archive_t30_report,
         fs.ArrivalAirport AS arrival_iata, lk.icao AS arrival_icao
  FROM m LEFT JOIN a0 USING (flight_key_id) LEFT JOIN a30 USING (flight_key_id)
  LEFT JOIN flight_schedule fs ON fs.FlightLegUtcId = m.flight_key_id LEFT JOIN lk ON lk.iata = fs.ArrivalAirport
)""")


def _presence_sql(k: int) -> str:
    p = f"(has_t{k}_report = 1 AND t{k}_report IS NOT NULL)"
    a = f"(coalesce(has_archive_t{k}_report = 1, false) AND archive_t{k}_report IS NOT NULL)"
    eq = f"({p} AND {a} AND {_norm_metar_sql(f't{k}_report')} = {_norm_metar_sql(f'archive_t{k}_report')})"
    return f"""count(*) AS num_records, count(*) FILTER (WHERE {p}) AS num_primary_available,
       count(*) FILTER (WHERE {a}) AS num_archive_available, count(*) FILTER (WHERE {p} AND {a}) AS num_both_present,
       count(*) FILTER (WHERE {p} AND NOT {a}) AS num_only_primary,
       count(*) FILTER (WHERE NOT {p} AND {a}) AS num_only_archive,
       count(*) FILTER (WHERE NOT {p} AND NOT {a}) AS num_both_missing,
       count(*) FILTER (WHERE {eq}) AS num_reports_equal,
       count(*) FILTER (WHERE {p}) / nullif(count(*), 0) AS pct_primary_available,
       count(*) FILTER (WHERE {a}) / nullif(count(*), 0) AS pct_archive_available,
       count(*) FILTER (WHERE {eq}) / nullif(count(*) FILTER (WHERE {p} AND {a}), 0)
         AS pct_reports_equal_of_both_present"""


# Reference SQL (DuckDB): provider comparison at T0 and T30.
OBSERVATION_SOURCE_QUALITY_SQL = _sources_sql() + "\n" + "\nUNION ALL\n".join(
    f"SELECT 't{k}' AS target, {_presence_sql(k)} FROM s" for k in OFFSETS)

# Reference SQL (DuckDB): provider comparison per arrival ICAO code at T0.
OBSERVATION_QUALITY_BY_AIRPORT_SQL = _sources_sql() + r"""
, g AS (SELECT CASE WHEN arrival_icao IS NULL OR trim(arrival_icao) = '' THEN 'MISSING' ELSE arrival_icao END AS icao,
               * FROM s)
SELECT icao, CASE WHEN icao = 'MISSING' THEN 'MISSING' ELSE coalesce(min(arrival_iata), 'MISSING') END AS iata,
       """ + _presence_sql(0) + r"""
FROM g GROUP BY icao
"""

# Reference SQL (DuckDB): availability per provider and offset over distinct flights, overall and at the hub.
OBSERVATION_COVERAGE_SQL = _sources_sql() + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{scope}' AS scope, '{prov}' AS provider, {k} AS offset_minutes,
       count(DISTINCT flight_key_id) AS flights,
       count(DISTINCT flight_key_id) FILTER (WHERE {flag} = 1) AS available,
       count(DISTINCT flight_key_id) - count(DISTINCT flight_key_id) FILTER (WHERE {flag} = 1) AS missing,
       count(DISTINCT flight_key_id) FILTER (WHERE {flag} = 1) / nullif(count(DISTINCT flight_key_id), 0) AS share
FROM s WHERE {cond}"""
    for scope, cond in (("all", "true"), ("hub", "arrival_iata = 'LHI'"))
    for prov, fmt in (("primary", "has_t{k}_report"), ("archive", "has_archive_t{k}_report"))
    for k in OFFSETS for flag in [fmt.format(k=k)])

# Reference SQL (DuckDB): per airport, rounded availability of each provider at T0 and their gap.
OBSERVATION_SOURCE_DIVERGENCE_SQL = "WITH q AS (" + OBSERVATION_QUALITY_BY_AIRPORT_SQL + r""")
SELECT icao, num_records, round(pct_primary_available * 100, 1) AS primary_pct,
       round(pct_archive_available * 100, 1) AS archive_pct,
       abs(round(pct_primary_available * 100, 1) - round(pct_archive_available * 100, 1)) AS gap_pct,
       round(pct_reports_equal_of_both_present * 100, 1) AS equal_pct
FROM q ORDER BY gap_pct DESC NULLS LAST, icao
"""
