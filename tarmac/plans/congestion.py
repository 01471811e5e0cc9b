"""Congestion at the hub: traffic series, look-back counts and per-arrival features.

Traffic is counted on scheduled times in 15-minute bins. Per-arrival features
join the bin-level series back on the bin number; windows over single flights
are partitioned by day (with a carry-in from a small per-day table) so that the
hub, which holds a large share of all flights, is never one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac import config
from tarmac.functions.timecols import bin_index, fractional_minutes
from tarmac.operators import traffic
from tarmac.operators.filters import drop_missing
from tarmac.operators.stats import dedupe_by_key, safe_corr
from tarmac.plans.cleaning import cleaned_flights
from tarmac.plans.legs import LEG_ORDER_SQL, latest_actuals_order
from tarmac.sources.tables import table

ROLLING_WINDOWS = (10, 20, 30, 45, 60, 75, 90, 120)
SELECTION_WINDOWS = (15, 30, 45, 60, 90)
# Look-back windows of the congestion features, in minutes.
FEATURE_WINDOWS = (10, 20, 30, 60, 75, 90, 120)
# Hub arrivals that lack one of these have no use as training rows.
NEEDED_FEATURES = (
    "tma_arrivals_30min", "tma_arrivals_60min", "tma_arrivals_90min", "tma_arrivals_120min", "congestion_by_distance",
    "congestion_acceleration", "time_to_previous_arrival_min",
)
# Features of the congestion forest.
FOREST_FEATURES = (
    "tma_arrivals_30min", "tma_arrivals_60min", "tma_arrivals_90min", "tma_arrivals_120min", "tma_congestion_trend",
    "inbound_direction_traffic", "arrival_wave_size", "time_to_previous_arrival_min", "congestion_by_distance",
    "congestion_acceleration",
)


def traffic_per_bin(spark: SparkSession, root: str) -> DataFrame:
    """Movements per airport, direction and bin over each airport's busy span, zero-filled."""
    counts = traffic.counts_per_bin(table(spark, root, "legs"))
    # Few counts become many bins: with a number given, Spark does not merge their small partitions into one task.
    counts = counts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "airport")
    dense = traffic.densify(counts)
    return traffic.with_bin_start(dense).select("airport", "direction", "bin_start", "n")


def hub_rolling(legs: DataFrame, hub: str, windows: Sequence[int]) -> DataFrame:
    counts = traffic.counts_per_bin(legs.where((F.col("ActualArrivalAirport") == hub) | (F.col("DepartureAirport") == hub)))
    dense = traffic.densify(counts.where(F.col("airport") == hub))
    return traffic.rolling_sums(dense, windows)


def rolling_hub_traffic(spark: SparkSession, root: str, hub: str = config.HUB,
                        windows: Sequence[int] = ROLLING_WINDOWS) -> DataFrame:
    r = traffic.with_bin_start(hub_rolling(table(spark, root, "legs"), hub, windows))
    return r.select("direction", "bin_start", "n", *[f"prev_{w}" for w in windows])


def sparse_arrival_traffic(spark: SparkSession, root: str) -> DataFrame:
    counts = traffic.counts_per_bin(table(spark, root, "legs")).where(F.col("direction") == "arrival")
    s = traffic.sparse_previous(counts.select("airport", "bin", "n"), 4)
    return traffic.with_bin_start(s).select("airport", "bin_start", "n", "prev4")


def hub_arrivals(legs: DataFrame, hub: str = config.HUB, order=None) -> DataFrame:
    """One row per leg key arriving at the hub with a scheduled in-block time."""
    a = legs.where((F.col("ActualArrivalAirport") == hub) & F.col("SIBT").isNotNull())
    return dedupe_by_key(a, "FlightLegUtcId", order or latest_actuals_order(legs.columns))


def wave_counts(arr: DataFrame) -> DataFrame:
    """Arrivals in the same bin, and in the same bin and city pair (null pair gives null)."""
    b = arr.withColumn("bin", bin_index("SIBT"))
    wave = F.count("*").over(Window.partitionBy("bin"))
    pair = F.when(F.col("CityPair").isNotNull(), F.count("*").over(Window.partitionBy("bin", "CityPair")))
    return b.withColumn("wave_size", wave).withColumn("direction_traffic", pair.cast("long"))


def arrival_wave_counts(spark: SparkSession, root: str, hub: str = config.HUB) -> DataFrame:
    w = traffic.with_bin_start(wave_counts(hub_arrivals(table(spark, root, "legs"), hub)))
    return w.select(F.col("FlightLegUtcId").alias("flight_leg_key"), "bin_start", "wave_size", "direction_traffic")


def previous_time(df: DataFrame, ts: str, key: str, day_last: DataFrame | None = None) -> DataFrame:
    """The previous row's ``ts`` in (ts, key) order, computed per day with a per-day carry-in.

    ``day_last`` (``_day``, ``_day_last``: the latest ``ts`` of each day) may be
    given when the caller already has it; otherwise it is aggregated from ``df``.
    """
    d = df.withColumn("_day", F.to_date(ts))
    w = Window.partitionBy("_day").orderBy(ts, key)
    d = d.withColumn("_prev_in_day", F.lag(ts).over(w))
    days = day_last if day_last is not None else d.groupBy("_day").agg(F.max(ts).alias("_day_last"))
    days = days.withColumn("_prev_day_last", F.lag("_day_last").over(Window.orderBy("_day"))).drop("_day_last")
    d = d.join(days, "_day", "left")
    return d.withColumn("_prev", F.coalesce("_prev_in_day", "_prev_day_last")).drop(
        "_day", "_prev_in_day", "_prev_day_last")


def spacing_minutes(prev: str, ts: str, cap: float = 180.0) -> F.Column:
    gap = fractional_minutes(prev, ts)
    gap = F.when(gap == 0, F.lit(0.1)).otherwise(gap)
    return F.when(gap.isNotNull(), F.least(F.greatest(gap, F.lit(0.0)), F.lit(cap)))


def arrival_spacing(spark: SparkSession, root: str, hub: str = config.HUB) -> DataFrame:
    arr = hub_arrivals(table(spark, root, "legs"), hub).select("FlightLegUtcId", "SIBT")
    p = previous_time(arr, "SIBT", "FlightLegUtcId")
    return p.select(F.col("FlightLegUtcId").alias("flight_leg_key"), F.col("SIBT").alias("sibt"),
                    spacing_minutes("_prev", "SIBT").alias("spacing_min"))


def hourly_normalized_traffic(spark: SparkSession, root: str, hub: str = config.HUB) -> DataFrame:
    legs = table(spark, root, "legs")
    arr = hub_arrivals(legs, hub).select("FlightLegUtcId", "SIBT").withColumn("bin", bin_index("SIBT"))
    roll = hub_rolling(legs, hub, (90,)).where(F.col("direction") == "arrival").select("bin", "prev_90")
    hours = arr.groupBy(F.hour("SIBT").alias("_h")).agg(F.count("*").alias("hour_total"))
    j = arr.join(roll, "bin", "left").join(F.broadcast(hours), F.hour("SIBT") == F.col("_h"), "left")
    return j.select(F.col("FlightLegUtcId").alias("flight_leg_key"), "prev_90", "hour_total",
                    (F.col("prev_90") / F.col("hour_total")).alias("ratio"))


def planned_vs_actual_traffic(spark: SparkSession, root: str, hub: str = config.HUB) -> DataFrame:
    arr = hub_arrivals(table(spark, root, "legs"), hub).select(
        "FlightLegUtcId", bin_index("SIBT").alias("_pb"), bin_index("AIBT").alias("_ab"))
    planned = arr.groupBy("_pb").agg(F.count("*").alias("planned_n"))
    actual = arr.where(F.col("_ab").isNotNull()).groupBy("_ab").agg(F.count("*").alias("actual_n"))
    j = arr.join(planned, "_pb", "left").join(actual, "_ab", "left")
    return j.select(F.col("FlightLegUtcId").alias("flight_leg_key"), "actual_n", "planned_n",
                    (F.col("actual_n") - F.col("planned_n")).alias("diff"))


def congestion_window_selection(spark: SparkSession, root: str, hub: str = config.HUB,
                                windows: Sequence[int] = SELECTION_WINDOWS) -> DataFrame:
    """Per direction, the look-back window whose counts correlate most with block delay."""
    legs = table(spark, root, "legs")
    arr = hub_arrivals(legs, hub, [F.col("AOBT").desc_nulls_last(), *latest_actuals_order(legs.columns)]).select(
        bin_index("SIBT").alias("bin"), F.col("BlockDelayDifference").cast("double").alias("y"))
    roll = hub_rolling(legs, hub, windows)
    wide = roll.groupBy("bin").pivot("direction", ["arrival", "departure"]).agg(
        *[F.first(f"prev_{w}").alias(f"p{w}") for w in windows])
    j = arr.join(wide, "bin", "left")
    structs = []
    for d in ("arrival", "departure"):
        for w in windows:
            x = F.col(f"{d}_p{w}").cast("double")
            structs.append(F.struct(F.lit(d).alias("direction"), F.lit(w).alias("window_minutes"),
                                    F.regr_count(F.col("y"), x).cast("long").alias("n"),
                                    safe_corr(x, F.col("y")).alias("correlation")))
    long = j.agg(*[s.alias(f"_s{i}") for i, s in enumerate(structs)]).select(
        F.inline(F.array(*[F.col(f"_s{i}") for i in range(len(structs))])))
    long = long.withColumn("correlation", F.when(F.col("n") >= 2, F.col("correlation")))
    rk = Window.partitionBy("direction").orderBy(F.abs("correlation").desc_nulls_last(), F.col("window_minutes"))
    return long.withColumn("_r", F.row_number().over(rk)).select(
        "direction", "window_minutes", "n", "correlation",
        ((F.col("_r") == 1) & F.col("correlation").isNotNull()).alias("chosen"))


def congestion_table(flights: DataFrame, hub: str = config.HUB) -> DataFrame:
    """Hub arrivals of a cleaned flight table with every congestion feature.

    Traffic is counted over the same hub arrivals, on scheduled in-block time.
    """
    arr = flights.where((F.col("fl_arrival_airport") == hub) & F.col("fl_sibt").isNotNull()).withColumn(
        "bin", bin_index("fl_sibt"))
    # One aggregate per bin gives the traffic series, the wave size, the hour totals and each day's last arrival
    # (a 15-minute bin lies within one hour and one day), so the cohort is read by two branches, this one and the
    # per-flight one, instead of once per derived table.
    per_bin = arr.groupBy("bin").agg(F.count("flight_leg_key").alias("n"), F.count("*").alias("_rows"),
                                     F.max("fl_sibt").alias("_last"))
    counts = per_bin.select(F.lit(hub).alias("airport"), F.lit("arrival").alias("direction"), "bin", "n")
    dense = traffic.densify(counts, ("arrival",))
    roll = traffic.rolling_sums(dense, FEATURE_WINDOWS).select(
        "bin", F.col("n").alias("arrival_wave_size"),
        *[F.col(f"prev_{w}").alias(f"tma_arrivals_{w}min") for w in FEATURE_WINDOWS])
    df = arr.join(roll, "bin", "left")
    n10, n30, n90 = F.col("tma_arrivals_10min"), F.col("tma_arrivals_30min"), F.col("tma_arrivals_90min")
    hours = per_bin.groupBy(F.hour(F.timestamp_seconds(F.col("bin") * F.lit(config.BIN_SECONDS))).alias("_h")).agg(
        F.sum("_rows").alias("tma_arrivals_hour_avg"))
    df = df.join(F.broadcast(hours), F.hour("fl_sibt") == F.col("_h"), "left").drop("_h")
    df = df.withColumns({
        "tma_congestion_trend": (n30 + 1) / (n90 + 1),
        "congestion_acceleration": (n10 + 1) / (n30 + 1),
        "tma_arrivals_normalized": n90 / F.col("tma_arrivals_hour_avg"),
        "inbound_direction_traffic": F.count("flight_leg_key").over(Window.partitionBy("bin", "fl_city_pair")),
    })
    days = per_bin.groupBy(F.to_date("_last").alias("_day")).agg(F.max("_last").alias("_day_last"))
    ratio = F.try_divide(n90.cast("double"), F.col("fl_great_circle_distance_nm"))
    df = df.withColumn("congestion_by_distance", F.when(ratio.isNotNull() & ~F.isnan(ratio),
                                                        F.least(F.greatest(ratio, F.lit(0.0)), F.lit(0.3))))
    df = previous_time(df, "fl_sibt", "flight_leg_key", day_last=days)
    df = df.withColumn("time_to_previous_arrival_min", spacing_minutes("_prev", "fl_sibt")).drop("_prev")
    return df.withColumns({
        "traffic_x_wave": n90 * F.col("arrival_wave_size"),
        "traffic_x_spacing": F.try_divide(n90.cast("double"), F.col("time_to_previous_arrival_min")),
    }).drop("bin")


def congestion_features(spark: SparkSession, root: str, hub: str = config.HUB) -> DataFrame:
    """Hub arrivals with their congestion features, without those that lack a needed one."""
    feats = drop_missing(congestion_table(cleaned_flights(spark, root, 0), hub), NEEDED_FEATURES)
    return feats.select("flight_leg_key", "fl_sibt", "fl_block_delay_min", "fl_touchdown_delay_min",
                        *(f"tma_arrivals_{w}min" for w in (10, 20, 75)), *FOREST_FEATURES, "tma_arrivals_hour_avg", "tma_arrivals_normalized",
                        "traffic_x_wave", "traffic_x_spacing")


# Reference SQL (DuckDB): movements per airport, direction and 15-minute bin over each airport's span.
TRAFFIC_PER_BIN_SQL = r"""
WITH mv AS (
  SELECT ActualArrivalAirport AS airport, 'arrival' AS direction,
         to_timestamp(floor(epoch(SIBT) / 900) * 900) AS bin_start, FlightLegUtcId AS leg
  FROM legs WHERE SIBT IS NOT NULL AND ActualArrivalAirport IS NOT NULL
  UNION ALL
  SELECT DepartureAirport, 'departure', to_timestamp(floor(epoch(SOBT) / 900) * 900), FlightLegUtcId
  FROM legs WHERE SOBT IS NOT NULL AND DepartureAirport IS NOT NULL
), counts AS (
  SELECT airport, direction, bin_start, count(DISTINCT leg) AS n FROM mv GROUP BY ALL
), spans AS (
  SELECT airport, min(bin_start) AS lo, max(bin_start) AS hi FROM counts GROUP BY airport
), grid AS (
  SELECT airport, d.direction, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS bin_start
  FROM spans, (VALUES ('arrival'), ('departure')) d(direction)
)
SELECT g.airport, g.direction, g.bin_start, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c USING (airport, direction, bin_start)
"""

# Reference SQL (DuckDB): wave size and same-city-pair traffic of each hub arrival.
ARRIVAL_WAVE_COUNTS_SQL = r"""
WITH arr AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY FlightLegUtcId ORDER BY """ + LEG_ORDER_SQL + r""") AS rn
    FROM legs WHERE ActualArrivalAirport = 'LHI' AND SIBT IS NOT NULL) WHERE rn = 1
), b AS (SELECT FlightLegUtcId, CityPair, to_timestamp(floor(epoch(SIBT) / 900) * 900) AS bin_start FROM arr)
SELECT x.FlightLegUtcId AS flight_leg_key, x.bin_start,
       (SELECT count(*) FROM b y WHERE y.bin_start = x.bin_start) AS wave_size,
       CASE WHEN x.CityPair IS NULL THEN NULL
            ELSE (SELECT count(*) FROM b y WHERE y.bin_start = x.bin_start AND y.CityPair = x.CityPair) END
         AS direction_traffic
FROM b x
"""

_HUB_ARRIVALS_CTE = r"""
hub_arr AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY FlightLegUtcId ORDER BY """ + LEG_ORDER_SQL + r""") AS rn
    FROM legs WHERE ActualArrivalAirport = 'LHI' AND SIBT IS NOT NULL) WHERE rn = 1
)"""

def _rolling_hub_sql(windows: Sequence[int]) -> str:
    return "WITH t AS (" + TRAFFIC_PER_BIN_SQL + ")\nSELECT direction, bin_start, n, " + ", ".join(
        f"sum(n) OVER (PARTITION BY direction ORDER BY bin_start ROWS BETWEEN {-(-w // 15)} PRECEDING AND 1 PRECEDING)"
        f" AS prev_{w}" for w in windows) + "\nFROM t WHERE airport = 'LHI'"


# Reference SQL (DuckDB): look-back sums over the hub's dense bin series, current bin excluded.
ROLLING_HUB_TRAFFIC_SQL = _rolling_hub_sql(ROLLING_WINDOWS)

# Reference SQL (DuckDB): arrivals in the four previous non-empty bins per airport.
SPARSE_ARRIVAL_TRAFFIC_SQL = r"""
WITH c AS (
  SELECT ActualArrivalAirport AS airport, to_timestamp(floor(epoch(SIBT) / 900) * 900) AS bin_start,
         count(DISTINCT FlightLegUtcId) AS n
  FROM legs WHERE SIBT IS NOT NULL AND ActualArrivalAirport IS NOT NULL GROUP BY ALL
)
SELECT airport, bin_start, n,
       coalesce(sum(n) OVER (PARTITION BY airport ORDER BY bin_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0)
         AS prev4
FROM c
"""

# Reference SQL (DuckDB): minutes since the previous scheduled hub arrival, clipped.
ARRIVAL_SPACING_SQL = "WITH " + _HUB_ARRIVALS_CTE + r""",
g AS (
  SELECT FlightLegUtcId AS flight_leg_key, SIBT AS sibt,
         (epoch(SIBT) - epoch(lag(SIBT) OVER (ORDER BY SIBT, FlightLegUtcId))) / 60.0 AS gap
  FROM hub_arr
)
SELECT flight_leg_key, sibt,
       CASE WHEN gap IS NULL THEN NULL ELSE least(greatest(CASE WHEN gap = 0 THEN 0.1 ELSE gap END, 0), 180) END
         AS spacing_min
FROM g
"""

# Reference SQL (DuckDB): preceding 90-minute arrivals over all hub arrivals of the same hour of day.
HOURLY_NORMALIZED_TRAFFIC_SQL = "WITH r AS (" + ROLLING_HUB_TRAFFIC_SQL + "), " + _HUB_ARRIVALS_CTE + r""",
h AS (SELECT hour(SIBT) AS hr, count(*) AS hour_total FROM hub_arr GROUP BY 1)
SELECT a.FlightLegUtcId AS flight_leg_key, r.prev_90, h.hour_total, r.prev_90 / h.hour_total AS ratio
FROM hub_arr a
LEFT JOIN r ON r.direction = 'arrival' AND r.bin_start = to_timestamp(floor(epoch(a.SIBT) / 900) * 900)
LEFT JOIN h ON h.hr = hour(a.SIBT)
"""

# Reference SQL (DuckDB): arrivals landing in the actual bin minus arrivals scheduled in the planned bin.
PLANNED_VS_ACTUAL_TRAFFIC_SQL = "WITH " + _HUB_ARRIVALS_CTE + r""",
b AS (SELECT FlightLegUtcId, floor(epoch(SIBT) / 900) AS pb, floor(epoch(AIBT) / 900) AS ab FROM hub_arr)
SELECT x.FlightLegUtcId AS flight_leg_key,
       CASE WHEN x.ab IS NULL THEN NULL ELSE (SELECT count(*) FROM b y WHERE y.ab = x.ab) END AS actual_n,
       (SELECT count(*) FROM b y WHERE y.pb = x.pb) AS planned_n,
       CASE WHEN x.ab IS NULL THEN NULL
            ELSE (SELECT count(*) FROM b y WHERE y.ab = x.ab) - (SELECT count(*) FROM b y WHERE y.pb = x.pb) END AS diff
FROM b x
"""

_BIN_OF_SIBT_SQL = "to_timestamp(floor(epoch(a.SIBT) / 900) * 900)"

# Reference SQL (DuckDB): per direction and look-back window, correlation of traffic with block delay.
CONGESTION_WINDOW_SELECTION_SQL = "WITH r AS (" + _rolling_hub_sql(SELECTION_WINDOWS) + r"""),
a AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY FlightLegUtcId ORDER BY AOBT DESC NULLS LAST, """ + LEG_ORDER_SQL + r""") AS rn
  FROM legs WHERE ActualArrivalAirport = 'LHI' AND SIBT IS NOT NULL) WHERE rn = 1),
j AS (SELECT CAST(a.BlockDelayDifference AS DOUBLE) AS y, """ + ", ".join(
    f"CAST(r{d[0]}.prev_{w} AS DOUBLE) AS {d}_p{w}" for d in ("arrival", "departure") for w in SELECTION_WINDOWS) + r"""
      FROM a
      LEFT JOIN r ra ON ra.direction = 'arrival' AND ra.bin_start = """ + _BIN_OF_SIBT_SQL + r"""
      LEFT JOIN r rd ON rd.direction = 'departure' AND rd.bin_start = """ + _BIN_OF_SIBT_SQL + r"""),
c AS (""" + "\n UNION ALL \n".join(
    f"SELECT '{d}' AS direction, {w} AS window_minutes, regr_count(y, {d}_p{w}) AS n, regr_sxy(y, {d}_p{w}) AS sxy,"
    f" regr_sxx(y, {d}_p{w}) AS sxx, regr_syy(y, {d}_p{w}) AS syy FROM j"
    for d in ("arrival", "departure") for w in SELECTION_WINDOWS) + r"""),
k AS (SELECT direction, window_minutes, n,
             CASE WHEN n >= 2 AND sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END AS correlation FROM c)
SELECT direction, window_minutes, n, correlation,
       (row_number() OVER (PARTITION BY direction ORDER BY abs(correlation) DESC NULLS LAST, window_minutes) = 1
        AND correlation IS NOT NULL) AS chosen
FROM k
"""
