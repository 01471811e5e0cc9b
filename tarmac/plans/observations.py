"""Observed weather at arrival: primary feed, archive provider and their comparison.

The primary feed stores, per (airport, date, hour), the history of observation
reports received in that hour. The archive provider delivers one text row per
report. Both are matched to flights by ``tarmac.operators.matching``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import config
from tarmac.functions.text import normalize_metar, observation_token
from tarmac.functions.timecols import observation_time
from tarmac.operators.matching import bucketed_window_join, nearest_pick
from tarmac.sources.tables import parse_archive_valid, require_columns, table


# ---------------------------------------------------------------- dimensions

def valid_airports(airports: DataFrame, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Airport versions valid at ``as_of``: (iata, icao, lat, lon), one per valid row."""
    require_columns(airports, ["IataAirportCode", "IcaoAirportCode", "DateFrom", "DateUntil"], "airports")
    ts = F.lit(as_of).cast("timestamp")
    return airports.where((F.col("DateFrom") <= ts) & (ts <= F.col("DateUntil")))


def icao_lookup(airports: DataFrame, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """One ICAO code per IATA code (the smallest among versions valid at ``as_of``).

    The airport dimension has one row per airport version, so it stays small
    (thousands of rows) and is broadcast into joins.
    """
    return (valid_airports(airports, as_of)
            .groupBy(F.col("IataAirportCode").alias("iata"))
            .agg(F.min("IcaoAirportCode").alias("icao")))


# ---------------------------------------------------------------- primary feed

def explode_observations(station_weather: DataFrame, allow_z: bool = False) -> DataFrame:
    """One row per received report carrying a ``DDHHMM`` token, with its observation time."""
    require_columns(station_weather, ["airport", "actual_metar__message"], "station_weather")
    entries = station_weather.select(
        "airport", F.explode("actual_metar__message").alias("_e"))
    return (
        entries.select(
            "airport",
            F.col("_e.value").alias("report"),
            F.col("_e.timestamp").alias("ingest_time"),
        )
        .withColumn("token", observation_token("report", allow_z))
        .where(F.col("token").isNotNull())
        .withColumn("obs_time", observation_time("token", "ingest_time"))
        .select("airport", "report", "token", "ingest_time", "obs_time")
    )


def primary_observation_table(spark: SparkSession, root: str) -> DataFrame:
    """The primary feed exploded to one row per observation report."""
    return explode_observations(table(spark, root, "station_weather"))


def scoped_schedule(schedule: DataFrame, start: dt.date = config.START, end: dt.date = config.END) -> DataFrame:
    """Schedule rows in scope for weather matching: not diverted, no suffix, date in range."""
    require_columns(schedule, ["FlightLegUtcId", "IsDiverted", "Suffix", "HeadStationDepartureDateUtc",
                               "ArrivalAirport", "ActualArrivalTimeUtc"], "flight_schedule")
    return schedule.where(
        (F.col("IsDiverted") == F.lit(False))
        & F.col("Suffix").isNull()
        & F.col("HeadStationDepartureDateUtc").between(F.lit(start), F.lit(end))
    )


def match_observations(
    flights: DataFrame,
    observations: DataFrame,
    *,
    key: str = "flight_key_id",
    airport: str = "airport",
    ata: str = "ata",
    offsets: Sequence[int] = config.MATCH_OFFSETS,
    window_minutes: int = config.MATCH_WINDOW_MIN,
) -> DataFrame:
    """Nearest primary report per flight and offset within [ATA - window, ATA].

    ``flights`` has (key, airport, ata); ``observations`` has (airport, report,
    ingest_time, obs_time). Distances are whole minutes, truncated; ties go to
    the earlier observation, then the later receipt, then the smaller text.
    One row per flight key; flights without candidates get flag 0 and nulls.
    """
    f = flights.select(F.col(key).alias("_key"), F.col(airport).alias("_apt"), F.col(ata).alias("_ata"))
    o = observations.select(
        F.col("airport").alias("_obs_apt"), F.col("report").alias("_report"),
        F.col("ingest_time").alias("_ingest"), F.col("obs_time").alias("_obs"))
    j = bucketed_window_join(f, o, flight_station="_apt", flight_time="_ata", obs_station="_obs_apt",
                             obs_time="_obs", window_minutes=window_minutes)
    present = F.col("_obs").isNotNull()
    ata_diff = F.timestamp_diff("MINUTE", F.col("_obs"), F.col("_ata"))
    aggs = []
    for k in offsets:
        target = F.col("_ata") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(k), F.lit(0))
        dist = F.abs(F.timestamp_diff("MINUTE", F.col("_obs"), target))
        aggs.append(nearest_pick(
            [dist, F.col("_obs"), -F.unix_micros(F.col("_ingest")), F.col("_report")],
            {"report": F.col("_report"), "obs_timestamp": F.col("_obs"), "ingest_timestamp": F.col("_ingest"),
             "target_diff_minutes": dist, "ata_diff_minutes": ata_diff},
            present,
        ).alias(f"_m{k}"))
    g = j.groupBy("_key").agg(*aggs)
    cols = [F.col("_key").alias(key)]
    for k in offsets:
        m = f"_m{k}"
        cols += [
            F.col(f"{m}.report").alias(f"t{k}_report"),
            F.col(f"{m}.obs_timestamp").alias(f"t{k}_obs_timestamp"),
            F.col(f"{m}.ingest_timestamp").alias(f"t{k}_ingest_timestamp"),
            F.col(f"{m}.target_diff_minutes").cast("long").alias(f"t{k}_target_diff_minutes"),
            F.col(f"{m}.ata_diff_minutes").cast("long").alias(f"t{k}_ata_diff_minutes"),
            F.when(F.col(m).isNotNull(), 1).otherwise(0).alias(f"has_t{k}_report"),
        ]
    return g.select(*cols)


def primary_match_frames(spark: SparkSession, root: str, start: dt.date = config.START,
                         end: dt.date = config.END, allow_z: bool = False) -> tuple[DataFrame, DataFrame]:
    """In-scope flights (key, airport, ata) and the exploded primary feed."""
    sched = scoped_schedule(table(spark, root, "flight_schedule"), start, end)
    flights = sched.select(F.col("FlightLegUtcId").alias("flight_key_id"),
                           F.col("ArrivalAirport").alias("airport"),
                           F.col("ActualArrivalTimeUtc").alias("ata"))
    obs = explode_observations(table(spark, root, "station_weather"), allow_z)
    return flights, obs


def primary_observation_match(spark: SparkSession, root: str, start: dt.date = config.START,
                              end: dt.date = config.END) -> DataFrame:
    """Every in-scope flight with its nearest primary report at T0 and T30."""
    flights, obs = primary_match_frames(spark, root, start, end)
    return match_observations(flights, obs)


# ---------------------------------------------------------------- archive provider

def clean_archive(archive: DataFrame) -> DataFrame:
    """Archive rows with a parsed time and a text; exact copies once."""
    require_columns(archive, ["station", "valid", "metar"], "station_archive")
    return (archive.select("station", parse_archive_valid("valid").alias("valid"), "metar")
            .where(F.col("valid").isNotNull() & F.col("metar").isNotNull() & F.col("station").isNotNull())
            .distinct())


def archive_station_ranges(spark: SparkSession, root: str) -> DataFrame:
    """First and last parsed time and row count per station, plus an overall row with station null."""
    a = table(spark, root, "station_archive").select("station", parse_archive_valid("valid").alias("t"))
    a = a.where(F.col("t").isNotNull())
    per = a.groupBy("station").agg(F.min("t").alias("first_time"), F.max("t").alias("last_time"),
                                   F.count("*").alias("rows"))
    overall = a.agg(F.min("t").alias("first_time"), F.max("t").alias("last_time"),
                    F.count("*").alias("rows")).where(F.col("rows") > 0)
    overall = overall.select(F.lit(None).cast("string").alias("station"), "first_time", "last_time", "rows")
    return per.select("station", "first_time", "last_time", "rows").unionByName(overall)


def match_archive_offsets(flights: DataFrame, archive: DataFrame, airports: DataFrame, *,
                          offsets: Sequence[int] = config.MATCH_OFFSETS,
                          window_minutes: int = config.MATCH_WINDOW_MIN,
                          as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Nearest archive report per flight and offset by ICAO station, exact distances rounded half to even.

    ``flights`` has (flight_key_id, airport, ata). Every offset searches the same
    window before arrival, so one bucketed join serves all of them and each
    offset is one ``min_by`` in the same aggregation. The result has
    ``flight_key_id`` and, per offset k, a struct ``t{k}`` with report,
    obs_timestamp, target_diff_minutes, ata_diff_minutes and has_report.
    Flights with a null time, or whose airport maps to no archived station,
    produce no row.
    """
    clean = clean_archive(archive)
    stations = clean.select(F.col("station").alias("icao")).distinct()
    lookup = (valid_airports(airports, as_of).select(F.col("IataAirportCode").alias("iata"),
                                                     F.col("IcaoAirportCode").alias("icao"))
              .join(stations, "icao", "left_semi")
              .groupBy("iata").agg(F.min("icao").alias("icao")))
    f = (flights.where(F.col("ata").isNotNull())
         .join(lookup, F.col("airport") == F.col("iata"), "inner")
         .select(F.col("flight_key_id").alias("_key"), F.col("icao").alias("_st"), F.col("ata").alias("_ata")))
    o = clean.select(F.col("station").alias("_ost"), F.col("valid").alias("_obs"), F.col("metar").alias("_report"))
    j = bucketed_window_join(f, o, flight_station="_st", flight_time="_ata", obs_station="_ost",
                             obs_time="_obs", window_minutes=window_minutes)
    ata_us = F.abs(F.unix_micros("_ata") - F.unix_micros("_obs"))
    picks = []
    for k in offsets:
        dist_us = F.abs(F.unix_micros("_obs") - (F.unix_micros("_ata") - F.lit(k * 60_000_000)))
        picks.append(nearest_pick(
            [dist_us, F.col("_obs"), F.col("_report")],
            {"report": F.col("_report"), "obs_timestamp": F.col("_obs"),
             "target_diff_minutes": F.bround(dist_us / F.lit(60_000_000.0), 0),
             "ata_diff_minutes": F.bround(ata_us / F.lit(60_000_000.0), 0)},
            F.col("_obs").isNotNull(),
        ).alias(f"_m{k}"))
    g = j.groupBy("_key").agg(*picks)
    return g.select(F.col("_key").alias("flight_key_id"), *[F.struct(
        F.col(f"_m{k}.report").alias("report"),
        F.col(f"_m{k}.obs_timestamp").alias("obs_timestamp"),
        F.col(f"_m{k}.target_diff_minutes").cast("long").alias("target_diff_minutes"),
        F.col(f"_m{k}.ata_diff_minutes").cast("long").alias("ata_diff_minutes"),
        F.when(F.col(f"_m{k}").isNotNull(), 1).otherwise(0).alias("has_report"),
    ).alias(f"t{k}") for k in offsets])


def match_archive(flights: DataFrame, archive: DataFrame, airports: DataFrame, *,
                  offset: int = 0, window_minutes: int = config.MATCH_WINDOW_MIN,
                  as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """The archive match at one offset: flight_key_id, report, obs_timestamp, both distances, has_report."""
    m = match_archive_offsets(flights, archive, airports, offsets=(offset,), window_minutes=window_minutes,
                              as_of=as_of)
    return m.select("flight_key_id", f"t{offset}.*")


def archive_observation_match(spark: SparkSession, root: str, offset: int = 0,
                              as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Flights matched to the archive provider's nearest report at one offset."""
    sched = table(spark, root, "flight_schedule")
    flights = sched.select(F.col("FlightLegUtcId").alias("flight_key_id"),
                           F.col("ArrivalAirport").alias("airport"),
                           F.col("ActualArrivalTimeUtc").alias("ata"))
    return match_archive(flights, table(spark, root, "station_archive"), table(spark, root, "airports"),
                         offset=offset, as_of=as_of)


def archive_observation_match_t30(spark: SparkSession, root: str) -> DataFrame:
    return archive_observation_match(spark, root, offset=30)


# Reference SQL (DuckDB, tables as views, session zone UTC) for the default
# primary match: a plain correlated pick per flight and offset.
PRIMARY_OBSERVATION_MATCH_SQL = r"""
WITH obs AS (
  SELECT sw.airport, u.e.value AS report, u.e.timestamp AS ingest_time,
         nullif(regexp_extract(u.e.value, '\w{4}\s+(\d{6})\s', 1), '') AS token
  FROM station_weather sw, unnest(sw.actual_metar__message) AS u(e)
), obs_t AS (
  SELECT airport, report, ingest_time,
         (CASE WHEN CAST(substr(token, 1, 2) AS INT) > day(ingest_time) + 1
               THEN date_trunc('month', ingest_time) - INTERVAL 1 MONTH
               ELSE date_trunc('month', ingest_time) END)
         + to_days(CAST(substr(token, 1, 2) AS INT) - 1)
         + to_hours(CAST(substr(token, 3, 2) AS INT))
         + to_minutes(CAST(substr(token, 5, 2) AS INT)) AS obs_time
  FROM obs WHERE token IS NOT NULL
), fl AS (
  SELECT FlightLegUtcId AS flight_key_id, ArrivalAirport AS airport, ActualArrivalTimeUtc AS ata
  FROM flight_schedule
  WHERE IsDiverted = false AND Suffix IS NULL
    AND HeadStationDepartureDateUtc BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), cand AS (
  SELECT fl.flight_key_id, fl.ata, o.report, o.ingest_time, o.obs_time,
         abs(date_sub('minute', o.obs_time, fl.ata)) AS d0,
         abs(date_sub('minute', o.obs_time, fl.ata - INTERVAL 30 MINUTE)) AS d30,
         date_sub('minute', o.obs_time, fl.ata) AS ata_diff
  FROM fl JOIN obs_t o
    ON o.airport = fl.airport AND o.obs_time >= fl.ata - INTERVAL 60 MINUTE AND o.obs_time <= fl.ata
), p0 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY flight_key_id
                 ORDER BY d0, obs_time, ingest_time DESC, report) AS rn FROM cand) WHERE rn = 1
), p30 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY flight_key_id
                 ORDER BY d30, obs_time, ingest_time DESC, report) AS rn FROM cand) WHERE rn = 1
)
SELECT fl.flight_key_id,
       p0.report AS t0_report, p0.obs_time AS t0_obs_timestamp, p0.ingest_time AS t0_ingest_timestamp,
       p0.d0 AS t0_target_diff_minutes, p0.ata_diff AS t0_ata_diff_minutes,
       CASE WHEN p0.flight_key_id IS NULL THEN 0 ELSE 1 END AS has_t0_report,
       p30.report AS t30_report, p30.obs_time AS t30_obs_timestamp, p30.ingest_time AS t30_ingest_timestamp,
       p30.d30 AS t30_target_diff_minutes, p30.ata_diff AS t30_ata_diff_minutes,
       CASE WHEN p30.flight_key_id IS NULL THEN 0 ELSE 1 END AS has_t30_report
FROM fl LEFT JOIN p0 USING (flight_key_id) LEFT JOIN p30 USING (flight_key_id)
"""

# Reference SQL for the archive match at offset 0.
ARCHIVE_OBSERVATION_MATCH_SQL = r"""
WITH arc AS (
  SELECT DISTINCT station, CAST(try_strptime(valid, '%Y-%m-%d %H:%M') AS TIMESTAMPTZ) AS valid, metar
  FROM station_archive
  WHERE regexp_full_match(valid, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}')
), arc2 AS (SELECT * FROM arc WHERE valid IS NOT NULL AND metar IS NOT NULL AND station IS NOT NULL),
lk AS (
  SELECT IataAirportCode AS iata, min(IcaoAirportCode) AS icao FROM airports
  WHERE DateFrom <= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00' <= DateUntil
    AND IcaoAirportCode IN (SELECT station FROM arc2)
  GROUP BY 1
), fl AS (
  SELECT s.FlightLegUtcId AS flight_key_id, lk.icao, s.ActualArrivalTimeUtc AS ata
  FROM flight_schedule s JOIN lk ON s.ArrivalAirport = lk.iata
  WHERE s.ActualArrivalTimeUtc IS NOT NULL
), cand AS (
  SELECT fl.flight_key_id, a.metar, a.valid,
         abs(epoch_us(a.valid) - epoch_us(fl.ata)) AS dist
  FROM fl JOIN arc2 a ON a.station = fl.icao
   AND a.valid >= fl.ata - INTERVAL 60 MINUTE AND a.valid <= fl.ata
), pick AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY flight_key_id ORDER BY dist, valid, metar) AS rn
                 FROM cand) WHERE rn = 1
)
SELECT fl.flight_key_id, pick.metar AS report, pick.valid AS obs_timestamp,
       CAST(round_even(pick.dist / 60000000.0, 0) AS BIGINT) AS target_diff_minutes,
       CAST(round_even(pick.dist / 60000000.0, 0) AS BIGINT) AS ata_diff_minutes,
       CASE WHEN pick.flight_key_id IS NULL THEN 0 ELSE 1 END AS has_report
FROM fl LEFT JOIN pick USING (flight_key_id)
"""

# Reference SQL for the archive station ranges.
ARCHIVE_STATION_RANGES_SQL = r"""
WITH a AS (
  SELECT station, CAST(strptime(valid, '%Y-%m-%d %H:%M') AS TIMESTAMPTZ) AS t FROM station_archive
  WHERE regexp_full_match(valid, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}') AND try_strptime(valid, '%Y-%m-%d %H:%M') IS NOT NULL
)
SELECT station, min(t) AS first_time, max(t) AS last_time, count(*) AS rows FROM a GROUP BY station
UNION ALL
SELECT NULL, min(t), max(t), count(*) FROM a HAVING count(*) > 0
"""

# Reference SQL for the exploded primary feed.
PRIMARY_OBSERVATION_TABLE_SQL = r"""
WITH obs AS (
  SELECT sw.airport, u.e.value AS report, u.e.timestamp AS ingest_time,
         nullif(regexp_extract(u.e.value, '\w{4}\s+(\d{6})\s', 1), '') AS token
  FROM station_weather sw, unnest(sw.actual_metar__message) AS u(e)
)
SELECT airport, report, token, ingest_time,
       (CASE WHEN CAST(substr(token, 1, 2) AS INT) > day(ingest_time) + 1
             THEN date_trunc('month', ingest_time) - INTERVAL 1 MONTH
             ELSE date_trunc('month', ingest_time) END)
       + to_days(CAST(substr(token, 1, 2) AS INT) - 1) + to_hours(CAST(substr(token, 3, 2) AS INT))
       + to_minutes(CAST(substr(token, 5, 2) AS INT)) AS obs_time
FROM obs WHERE token IS NOT NULL
"""


def archive_match_sql(offset: int) -> str:
    """Reference SQL for the archive match at ``offset`` minutes."""
    return ARCHIVE_OBSERVATION_MATCH_SQL.replace(
        "abs(epoch_us(a.valid) - epoch_us(fl.ata)) AS dist",
        f"abs(epoch_us(a.valid) - (epoch_us(fl.ata) - {offset} * 60000000)) AS dist, "
        "abs(epoch_us(fl.ata) - epoch_us(a.valid)) AS ata_dist").replace(
        "CAST(round_even(pick.dist / 60000000.0, 0) AS BIGINT) AS ata_diff_minutes",
        "CAST(round_even(pick.ata_dist / 60000000.0, 0) AS BIGINT) AS ata_diff_minutes")
