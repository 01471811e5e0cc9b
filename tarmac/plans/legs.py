"""Jobs over the flight-leg table alone: deduplication, profiles and distributions.

Unless stated otherwise a job starts from ``leg_dedupe``: one row per
FlightLegUtcId, preferring the most recently updated actual times.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac import config
from tarmac.functions.text import null_if_sentinel
from tarmac.functions.weathercols import distance_band_index, distance_band_label
from tarmac.operators import stats
from tarmac.sources.tables import require_columns, table

_log = logging.getLogger(__name__)

# Duration and delay columns of a leg, in minutes.
DELAY_COLUMNS = (
    "ActualTaxiOutDuration", "ActualTaxiInDuration", "DepartureDelayDifference", "BlockDelayDifference",
    "ArrivalDelayDifference", "ActualTripDuration", "FlightPlanTripDuration",
)

# Departure-date periods counted by default: history, the last quarter of 2025
# and the first quarter of 2026.
DEFAULT_PERIODS = (
    ("2023-10-01 to 2025-09-30", dt.date(2023, 10, 1), dt.date(2025, 9, 30)),
    ("2025-10-01 to 2025-12-31", dt.date(2025, 10, 1), dt.date(2025, 12, 31)),
    ("2026-01-01 to 2026-03-31", dt.date(2026, 1, 1), dt.date(2026, 3, 31)),
)

DEFAULT_TREND_FEATURES = ("DepartureDelayDifference", "ActualTaxiOutDuration", "ActualTaxiInDuration",
                          "GreatCircleDistance")


# Columns of the legs table after the three actual times, in the order they break remaining ties.
TIE_BREAK_COLUMNS = (
    "FlightLegUtcLegId", "ActualArrivalAirport", "AIBT", "ArrivalDelayDifference", "DepartureDelayDifference",
    "BlockDelayDifference", "ActualBlockTimeUtc", "ActualTaxiOutDuration", "ActualTaxiInDuration",
    "ActualTripDuration", "FlightPlanVersion", "IsDiverted", "AircraftRegistration", "ArrivalRunway",
)


# Columns of the legs table in table order; the last ties are broken on those not used above.
LEGS_COLUMNS = (
    "FlightLegUtcId", "FlightLegUtcLegId", "Season", "Airline", "FlightCode", "Suffix", "ServiceType",
    "FlightProduct", "CityPair", "Direction", "DepartureAirport", "PlannedArrivalAirport", "ActualArrivalAirport",
    "AircraftType", "AircraftSubType", "AircraftRegistration", "AircraftOwner", "FlightPlanSTAR",
    "FlightPlanDepartureRunway", "FlightPlanArrivalRunway", "ArrivalRunway", "HeadStationDepartureDateUtc", "SDD",
    "ScheduledArrivalDateUtc", "SOBT", "AOBT", "SIBT", "AIBT", "ATDT", "ScheduledBlockTimeUtc", "ActualBlockTimeUtc",
    "ActualTaxiOutDuration", "ActualTaxiInDuration", "FlightPlanTripDuration", "ActualTripDuration",
    "DepartureDelayDifference", "BlockDelayDifference", "ArrivalDelayDifference", "FlightNumber", "FlightPlanVersion",
    "GreatCircleDistance", "TheoreticalAbnormalPhaseFuel", "AbnormalPhaseFuel", "IsDiverted",
)

_LATEST = ("AIBT", "AOBT", "ATDT")


def _remaining(columns: Sequence[str]) -> list[str]:
    used = set(_LATEST) | set(TIE_BREAK_COLUMNS) | {"FlightLegUtcId"}
    return [c for c in columns if c not in used]


# The same order as SQL text, for the reference queries.
def leg_order_sql(columns: Sequence[str] = LEGS_COLUMNS) -> str:
    return ", ".join([f"{c} DESC NULLS LAST" for c in _LATEST] + [
        f"{c} ASC NULLS LAST" for c in (*TIE_BREAK_COLUMNS, *_remaining(LEGS_COLUMNS)) if c in columns])


LEG_ORDER_SQL = leg_order_sql()


def latest_actuals_order(columns: Sequence[str] = ()) -> list:
    """Most recently updated actual times first, nulls last; then fixed tie-breakers present in ``columns``.

    The remaining columns close the order, so the kept row is the same on every
    run even when two rows agree on all the times and tie-breakers.
    """
    order = [F.col(c).desc_nulls_last() for c in _LATEST]
    return order + [F.col(c).asc_nulls_last() for c in (*TIE_BREAK_COLUMNS, *_remaining(columns)) if c in columns]


def dedupe_legs(legs: DataFrame) -> DataFrame:
    """One row per FlightLegUtcId: latest AIBT, then AOBT, then ATDT, nulls last."""
    require_columns(legs, ["FlightLegUtcId", "AIBT", "AOBT", "ATDT"], "legs")
    return stats.dedupe_by_key(legs, "FlightLegUtcId", latest_actuals_order(legs.columns))


def dedupe_legs_observed(legs: DataFrame) -> tuple[DataFrame, Observation, Observation]:
    """``dedupe_legs`` with row counts observed on the way in and out.

    After the first action on the result, ``removed_rows(before, after)`` gives
    the number of rows dropped without another pass over the data.
    """
    before = Observation("legs_in")
    after = Observation("legs_out")
    counted = legs.observe(before, F.count(F.lit(1)).alias("rows"))
    out = dedupe_legs(counted).observe(after, F.count(F.lit(1)).alias("rows"))
    return out, before, after


def removed_rows(before: Observation, after: Observation) -> int:
    return int(before.get["rows"]) - int(after.get["rows"])


def deduped_legs(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """One row per leg, with the key, the actual times and ``columns``, or all columns if none is named.

    No other column is read or shuffled. Rows of a leg with equal actual times
    are told apart by the named columns only.
    """
    legs = table(spark, root, "legs")
    if columns:
        legs = legs.select(*dict.fromkeys(("FlightLegUtcId", *_LATEST, *columns)))
    return dedupe_legs(legs)


def leg_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """All legs columns, one row per leg key; logs how many rows were removed."""
    legs = table(spark, root, "legs")
    counts = legs.agg(F.count("*").alias("rows"), F.countDistinct("FlightLegUtcId").alias("keys")).first()
    _log.info("leg_dedupe removes %d of %d rows", counts["rows"] - counts["keys"], counts["rows"])
    return dedupe_legs(legs)


def leg_listing(spark: SparkSession, root: str, hub: str = config.HUB, min_minutes: int = 15) -> DataFrame:
    """Arrivals at the hub that were at least ``min_minutes`` late, day by day, through the SQL template."""
    from tarmac.sources.sql import run_sql_template
    return run_sql_template(spark, root, "leg_listing", hub=hub, min_minutes=min_minutes)


def duplicate_leg_audit(spark: SparkSession, root: str) -> DataFrame:
    legs = table(spark, root, "legs")
    return stats.duplicate_key_audit(legs, "FlightLegUtcId").select(
        F.col("FlightLegUtcId").alias("flight_leg_key"), "rows", "distinct_rows")


def missing_plan_by_owner(spark: SparkSession, root: str) -> DataFrame:
    legs = deduped_legs(spark, root)
    plan_ids = table(spark, root, "plans").select("FlightLegUtcLegId").distinct().withColumn("_has", F.lit(1))
    j = legs.join(plan_ids, "FlightLegUtcLegId", "left")
    out = j.groupBy(null_if_sentinel("AircraftOwner").alias("owner")).agg(
        F.count("*").alias("legs"), F.sum(F.coalesce("_has", F.lit(0))).alias("_with"))
    return out.select("owner", "legs", (F.lit(100.0) * (F.lit(1.0) - F.col("_with") / F.col("legs"))).alias(
        "pct_missing")).orderBy(F.col("pct_missing").desc(), F.col("owner").asc_nulls_last())


def column_null_profile(spark: SparkSession, root: str, name: str = "legs") -> DataFrame:
    return stats.null_profile(table(spark, root, name))


def delay_summary_stats(spark: SparkSession, root: str, columns: Sequence[str] = DELAY_COLUMNS) -> DataFrame:
    return stats.describe_columns(deduped_legs(spark, root, *columns), list(columns))


def distance_band_counts(spark: SparkSession, root: str, width: int = 500) -> DataFrame:
    legs = deduped_legs(spark, root, "GreatCircleDistance")
    idx = distance_band_index("GreatCircleDistance", width)
    counts = legs.select(idx.alias("band_index")).where(F.col("band_index").isNotNull()).groupBy(
        "band_index").agg(F.count("*").alias("n"))
    top = counts.agg(F.max("band_index").alias("_top"))
    bands = top.where(F.col("_top").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.col("_top"))).alias("band_index"))
    return bands.join(counts, "band_index", "left").select(
        F.col("band_index").cast("int").alias("band_index"),
        distance_band_label("band_index", width).alias("band"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def delay_histogram(spark: SparkSession, root: str, column: str = "ArrivalDelayDifference",
                    bins: int = 50) -> DataFrame:
    return stats.histogram(deduped_legs(spark, root, column), F.col(column), bins)


def delay_density(spark: SparkSession, root: str, column: str = "ArrivalDelayDifference",
                  points: int = 200) -> DataFrame:
    return stats.density_curve(deduped_legs(spark, root, column), F.col(column), points)


def delay_box_stats(spark: SparkSession, root: str, value: str = "BlockDelayDifference",
                    by: str = "DepartureAirport") -> DataFrame:
    return stats.box_stats(deduped_legs(spark, root, value, by), value, by)


def route_delay_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    legs = deduped_legs(spark, root, "ArrivalDelayDifference", "DepartureAirport", "ActualArrivalAirport").where(
        F.col("ArrivalDelayDifference").isNotNull() & F.col("DepartureAirport").isNotNull()
        & F.col("ActualArrivalAirport").isNotNull())
    per = legs.groupBy(F.col("DepartureAirport").alias("origin"), F.col("ActualArrivalAirport").alias(
        "destination")).agg(F.count("*").alias("legs"), F.avg("ArrivalDelayDifference").alias("mean_delay"))
    order = [F.col("mean_delay").desc(), F.col("legs").desc(), F.col("origin").asc(), F.col("destination").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "origin", "destination",
                      "legs", "mean_delay")


def frequent_categories(spark: SparkSession, root: str, column: str = "DepartureAirport",
                        k: int | None = None) -> DataFrame:
    if k is None:
        k = 15 if column in ("DepartureAirport", "ActualArrivalAirport", "PlannedArrivalAirport") else 10
    return stats.top_k_frequent(deduped_legs(spark, root, column), column, k)


def top_origin_legs(spark: SparkSession, root: str, column: str = "DepartureAirport", k: int = 10) -> DataFrame:
    legs = deduped_legs(spark, root)
    top = stats.top_k_frequent(legs, column, k).select(F.col("value").alias("_v"))
    return legs.join(F.broadcast(top), null_if_sentinel(column) == F.col("_v"), "left_semi")


def long_flight_profile(spark: SparkSession, root: str, q: float = 0.9, k: int = 5) -> DataFrame:
    legs = deduped_legs(spark, root, "FlightPlanTripDuration", "AircraftType",
                        "DepartureAirport", "ActualArrivalAirport")
    # The threshold is one scalar; it returns to the plan as a literal filter.
    thr = legs.agg(F.percentile(F.col("FlightPlanTripDuration").cast("double"), q)).first()[0]
    long_legs = legs.where(F.col("FlightPlanTripDuration") > F.lit(thr).cast("double")).withColumn(
        "threshold", F.lit(thr).cast("double"))
    kinds = {
        "aircraft_type": null_if_sentinel("AircraftType"),
        "route": F.concat_ws("-", "DepartureAirport", "ActualArrivalAirport"),
    }
    # Both kinds are counted in one pass: each long leg gives one (kind, value) row per kind.
    pairs = long_legs.select("threshold", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), expr.alias("value")) for kind, expr in kinds.items()])))
    counts = pairs.where(F.col("value").isNotNull()).groupBy("kind", "value", "threshold").agg(
        F.count("*").alias("n"))
    w = Window.partitionBy("kind").orderBy(F.col("n").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("kind", "rank", "value", "n", "threshold")


def flight_sample(spark: SparkSession, root: str, n: int = 300, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) legs without replacement, chosen by a seeded row hash."""
    legs = table(spark, root, "legs")
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in legs.columns])
    return legs.withColumn("_h", h).orderBy("_h", *legs.columns).limit(n).drop("_h")


def target_correlations(spark: SparkSession, root: str, target: str = "ArrivalDelayDifference",
                        k: int = 10) -> DataFrame:
    cols = stats.numeric_columns(table(spark, root, "legs"))
    legs = deduped_legs(spark, root, *cols)
    t = stats.as_double(legs, target)
    row = legs.agg(*[F.struct(F.lit(c).alias("column"), F.regr_count(t, stats.as_double(legs, c)).alias("n"),
                              stats.safe_corr(stats.as_double(legs, c), t).alias("correlation")).alias(f"_c{i}")
                     for i, c in enumerate(cols)])
    long = row.select(F.inline(F.array(*[F.col(f"_c{i}") for i in range(len(cols))])))
    long = long.withColumn("correlation", F.when(F.col("column") == target, F.when(
        F.col("correlation").isNotNull(), F.lit(1.0))).otherwise(F.col("correlation")))
    long = long.where((F.col("n") >= 2) & F.col("correlation").isNotNull())
    order = [F.col("correlation").desc(), F.col("column").asc()]
    return long.orderBy(*order).limit(k).select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                                                "column", F.col("n").cast("long").alias("n"), "correlation")


def numeric_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    columns = stats.numeric_columns(table(spark, root, "legs"))
    return stats.correlation_long(deduped_legs(spark, root, *columns), columns)


def delay_trend_lines(spark: SparkSession, root: str, features: Sequence[str] = DEFAULT_TREND_FEATURES,
                      target: str = "ArrivalDelayDifference") -> DataFrame:
    legs = deduped_legs(spark, root, *features, target)
    cond = F.col(target).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    rows = legs.where(cond)
    y = F.col(target).cast("double")
    structs = []
    for f in features:
        x = F.col(f).cast("double")
        n = F.regr_count(y, x)
        structs.append(F.struct(
            F.lit(f).alias("feature"), n.cast("long").alias("n"),
            F.when(n > 10, F.regr_slope(y, x)).alias("slope"),
            F.when(n > 10, F.regr_intercept(y, x)).alias("intercept"),
            F.when(n >= 2, stats.safe_corr(x, y)).alias("r")))
    return rows.agg(*[s.alias(f"_s{i}") for i, s in enumerate(structs)]).select(
        F.inline(F.array(*[F.col(f"_s{i}") for i in range(len(structs))])))


def period_counts(spark: SparkSession, root: str,
                  periods: Sequence[tuple[str, dt.date, dt.date]] = DEFAULT_PERIODS) -> DataFrame:
    legs = deduped_legs(spark, root, "HeadStationDepartureDateUtc")
    d = F.col("HeadStationDepartureDateUtc")
    row = legs.agg(*[F.count_if(d.between(F.lit(s), F.lit(e))).alias(f"_p{i}") for i, (_, s, e) in enumerate(periods)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("period"), F.col(f"_p{i}").cast("long").alias("n"))
        for i, (name, _, _) in enumerate(periods)])))


# Reference SQL (DuckDB): keys occurring more than once, with row and distinct-row counts.
DUPLICATE_LEG_AUDIT_SQL = r"""
WITH c AS (SELECT FlightLegUtcId, count(*) AS rows FROM legs GROUP BY 1 HAVING count(*) > 1),
d AS (SELECT FlightLegUtcId, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM legs) GROUP BY 1)
SELECT c.FlightLegUtcId AS flight_leg_key, rows, distinct_rows FROM c JOIN d USING (FlightLegUtcId)
"""

# Reference SQL (DuckDB): legs and share without a plan per owner, over deduplicated legs.
MISSING_PLAN_BY_OWNER_SQL = r"""
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY FlightLegUtcId
      ORDER BY """ + LEG_ORDER_SQL + r""") AS rn FROM legs) WHERE rn = 1
)
SELECT CASE WHEN AircraftOwner IN ('NULL', 'None', 'NaN') OR regexp_full_match(AircraftOwner, '\s*') THEN NULL
            ELSE AircraftOwner END AS owner,
       count(*) AS legs,
       100.0 * (1 - avg(CASE WHEN EXISTS (SELECT 1 FROM plans p WHERE p.FlightLegUtcLegId = l.FlightLegUtcLegId)
                             THEN 1.0 ELSE 0.0 END)) AS pct_missing
FROM l GROUP BY 1
"""

# Deduplicated legs for the reference SQL below: latest AIBT, then AOBT, then ATDT.
LEGS_DEDUPED_CTE = r"""
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY FlightLegUtcId
                                 ORDER BY """ + LEG_ORDER_SQL + """) AS rn
    FROM legs) WHERE rn = 1
)
"""

# Reference SQL (DuckDB): one row per leg key, the latest actual times kept.
LEG_DEDUPE_SQL = LEGS_DEDUPED_CTE + "SELECT * FROM d"

# Reference SQL (DuckDB): hub arrivals at least a quarter of an hour late.
LEG_LISTING_SQL = f"""
WITH late AS (SELECT *, date_sub('minute', SIBT, AIBT) AS minutes_late FROM legs WHERE ActualArrivalAirport = '{config.HUB}')
SELECT CAST(AIBT AS DATE) AS arrival_day, minutes_late, DepartureAirport AS origin, ArrivalRunway AS runway,
       FlightLegUtcId AS leg_key
FROM late WHERE minutes_late >= 15 ORDER BY arrival_day, minutes_late DESC, leg_key
"""

# Reference SQL (DuckDB): summary statistics of the delay and duration columns.
DELAY_SUMMARY_STATS_SQL = LEGS_DEDUPED_CTE + "\n UNION ALL \n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q75,
       max({c})::DOUBLE AS max FROM d""" for c in DELAY_COLUMNS)

# Reference SQL (DuckDB): legs per 500 nm band from the first band to the largest distance's band.
DISTANCE_BAND_COUNTS_SQL = LEGS_DEDUPED_CTE + r"""
, b AS (SELECT CAST(greatest(ceil(GreatCircleDistance / 500) - 1, 0) AS INT) AS band_index
        FROM d WHERE GreatCircleDistance >= 0)
SELECT i AS band_index, format('{}-{} nm', i * 500, (i + 1) * 500) AS band,
       (SELECT count(*) FROM b WHERE b.band_index = i) AS n
FROM (SELECT unnest(range(0, (SELECT max(band_index) FROM b) + 1)) AS i)
"""

# Reference SQL (DuckDB): the ten routes with the highest mean arrival delay.
ROUTE_DELAY_RANKING_SQL = LEGS_DEDUPED_CTE + r"""
, r AS (SELECT DepartureAirport AS origin, ActualArrivalAirport AS destination, count(*) AS legs,
               avg(ArrivalDelayDifference) AS mean_delay
        FROM d WHERE ArrivalDelayDifference IS NOT NULL AND DepartureAirport IS NOT NULL
          AND ActualArrivalAirport IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY mean_delay DESC, legs DESC, origin, destination) AS rank, * FROM r
ORDER BY rank LIMIT 10
"""

# Reference SQL (DuckDB): the fifteen commonest origins, sentinel text excluded.
FREQUENT_CATEGORIES_SQL = LEGS_DEDUPED_CTE + r"""
, v AS (SELECT DepartureAirport AS value FROM d
        WHERE DepartureAirport IS NOT NULL AND DepartureAirport NOT IN ('NULL', 'None', 'NaN')
          AND NOT regexp_full_match(DepartureAirport, '\s*'))
SELECT row_number() OVER (ORDER BY count(*) DESC, value) AS rank, value, count(*) AS n
FROM v GROUP BY value ORDER BY rank LIMIT 15
"""

# Reference SQL (DuckDB): legs per default departure-date period.
PERIOD_COUNTS_SQL = LEGS_DEDUPED_CTE + "\n UNION ALL \n".join(
    f"SELECT '{name}' AS period, count(*) FILTER (WHERE HeadStationDepartureDateUtc BETWEEN DATE '{s}' AND DATE '{e}')"
    f" AS n FROM d" for name, s, e in DEFAULT_PERIODS)

# Reference SQL (DuckDB): least-squares lines of arrival delay after listwise deletion.
DELAY_TREND_LINES_SQL = LEGS_DEDUPED_CTE + r"""
, l AS (SELECT * FROM d WHERE ArrivalDelayDifference IS NOT NULL AND DepartureDelayDifference IS NOT NULL
          AND ActualTaxiOutDuration IS NOT NULL AND ActualTaxiInDuration IS NOT NULL AND GreatCircleDistance IS NOT NULL)
""" + "\n UNION ALL \n".join(
    f"""SELECT '{f}' AS feature, count(*) AS n,
       CASE WHEN count(*) > 10 THEN regr_slope(ArrivalDelayDifference, {f}) END AS slope,
       CASE WHEN count(*) > 10 THEN regr_intercept(ArrivalDelayDifference, {f}) END AS intercept,
       CASE WHEN var_pop({f}) > 0 AND var_pop(ArrivalDelayDifference) > 0
            THEN corr({f}, ArrivalDelayDifference) END AS r FROM l""" for f in DEFAULT_TREND_FEATURES)

# Reference SQL (DuckDB): box statistics of block delay per origin.
DELAY_BOX_STATS_SQL = LEGS_DEDUPED_CTE + r"""
, v AS (SELECT DepartureAirport AS "group", CAST(BlockDelayDifference AS DOUBLE) AS v FROM d
        WHERE DepartureAirport IS NOT NULL AND BlockDelayDifference IS NOT NULL)
, q AS (SELECT "group", count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3 FROM v GROUP BY 1)
, w AS (SELECT q.*, (SELECT min(v) FROM v x WHERE x."group" = q."group" AND x.v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
               (SELECT max(v) FROM v x WHERE x."group" = q."group" AND x.v <= q3 + 1.5 * (q3 - q1)) AS whisker_high
        FROM q)
SELECT w.*, (SELECT count(*) FROM v x WHERE x."group" = w."group"
              AND (x.v < w.whisker_low OR x.v > w.whisker_high)) AS outliers FROM w
"""

_SENTINEL_FREE = r"""{c} IS NOT NULL AND {c} NOT IN ('NULL', 'None', 'NaN') AND NOT regexp_full_match({c}, '\s*')"""

# Reference SQL (DuckDB): legs whose origin is among the ten commonest origins.
TOP_ORIGIN_LEGS_SQL = LEGS_DEDUPED_CTE + r"""
, t AS (SELECT DepartureAirport AS value FROM d WHERE """ + _SENTINEL_FREE.format(c="DepartureAirport") + r"""
        GROUP BY 1 ORDER BY count(*) DESC, value LIMIT 10)
SELECT * FROM d WHERE DepartureAirport IN (SELECT value FROM t)
"""

# Reference SQL (DuckDB): 50 equal-width bins of arrival delay from its minimum to its maximum.
DELAY_HISTOGRAM_SQL = LEGS_DEDUPED_CTE + r"""
, v AS (SELECT CAST(ArrivalDelayDifference AS DOUBLE) AS v FROM d WHERE ArrivalDelayDifference IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50 AS w FROM v HAVING count(*) > 0),
b AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE least(CAST(floor((v.v - s.lo) / s.w) AS INT) + 1, 50) END AS bin
      FROM v, s)
SELECT CAST(i AS INT) AS bin, s.lo + (i - 1) * s.w AS lower,
       CASE WHEN i = 50 THEN s.hi ELSE s.lo + i * s.w END AS upper,
       (SELECT count(*) FROM b WHERE b.bin = i) AS n
FROM s, (SELECT unnest(range(1, 51)) AS i)
"""

# Spark's simple type names of the DuckDB types the legs table is read as.
_SPARK_TYPE_NAMES = (("VARCHAR", "string"), ("BIGINT", "bigint"), ("INTEGER", "int"), ("DOUBLE", "double"),
                     ("BOOLEAN", "boolean"), ("DATE", "date"), ("TIMESTAMP WITH TIME ZONE", "timestamp"))

# Reference SQL (DuckDB): null and non-null counts and null share of every legs column, ranked.
COLUMN_NULL_PROFILE_SQL = "WITH c AS (" + "\n UNION ALL \n".join(
    f"""SELECT '{c}' AS "column", count(*) - count("{c}") AS nulls, count("{c}") AS non_null, count(*) AS n_rows
        FROM legs""" for c in LEGS_COLUMNS) + r"""),
t AS (SELECT column_name, CASE data_type """ + " ".join(
    f"WHEN '{d}' THEN '{s}'" for d, s in _SPARK_TYPE_NAMES) + r""" END AS type
      FROM information_schema.columns WHERE table_name = 'legs')
SELECT c."column", t.type, c.nulls, c.non_null,
       CASE WHEN c.n_rows > 0 THEN CAST(c.nulls AS DOUBLE) / c.n_rows END AS null_share,
       CAST(row_number() OVER (ORDER BY CASE WHEN c.n_rows > 0 THEN CAST(c.nulls AS DOUBLE) / c.n_rows END
                               DESC NULLS LAST, c."column") AS INT) AS rank
FROM c JOIN t ON t.column_name = c."column"
"""

# Numeric columns of the legs table in table order; the diversion flag counts as 0/1.
LEGS_NUMERIC_COLUMNS = (
    "ScheduledBlockTimeUtc", "ActualBlockTimeUtc", "ActualTaxiOutDuration", "ActualTaxiInDuration",
    "FlightPlanTripDuration", "ActualTripDuration", "DepartureDelayDifference", "BlockDelayDifference",
    "ArrivalDelayDifference", "FlightNumber", "FlightPlanVersion", "GreatCircleDistance",
    "TheoreticalAbnormalPhaseFuel", "AbnormalPhaseFuel", "IsDiverted",
)


def _num_sql(c: str) -> str:
    if c == "IsDiverted":
        return "CAST(CAST(IsDiverted AS INT) AS DOUBLE)"
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _corr_sql(a: str, b: str) -> str:
    x, y = _num_sql(a), _num_sql(b)
    return (f"SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({y}, {x}) AS n, "
            f"regr_sxy({y}, {x}) AS sxy, regr_sxx({y}, {x}) AS sxx, regr_syy({y}, {x}) AS syy FROM d")


_CORR_VALUE_SQL = """CASE WHEN n >= 2 AND sxx * syy > 0 THEN
       CASE WHEN column_a = column_b THEN 1.0 ELSE sxy / sqrt(sxx * syy) END END"""

# Reference SQL (DuckDB): Pearson correlation of every ordered pair of numeric legs columns.
# Ties between versions of a leg are broken by the numeric columns alone, as no others are read.
_NUMERIC_DEDUPED_CTE = LEGS_DEDUPED_CTE.replace(LEG_ORDER_SQL, leg_order_sql(LEGS_NUMERIC_COLUMNS))
NUMERIC_CORRELATION_MATRIX_SQL = _NUMERIC_DEDUPED_CTE + ", p AS (" + "\n UNION ALL \n".join(
    _corr_sql(a, b) for a in LEGS_NUMERIC_COLUMNS for b in LEGS_NUMERIC_COLUMNS) + r""")
SELECT column_a, column_b, n, """ + _CORR_VALUE_SQL + r""" AS correlation FROM p
"""

# Reference SQL (DuckDB): the ten numeric legs columns most correlated with arrival delay.
TARGET_CORRELATIONS_SQL = _NUMERIC_DEDUPED_CTE + ", p AS (" + "\n UNION ALL \n".join(
    _corr_sql(a, "ArrivalDelayDifference") for a in LEGS_NUMERIC_COLUMNS) + r"""),
c AS (SELECT column_a AS "column", n, """ + _CORR_VALUE_SQL.replace("column_b", "'ArrivalDelayDifference'") + r"""
      AS correlation FROM p)
SELECT CAST(row_number() OVER (ORDER BY correlation DESC, "column") AS INT) AS rank, "column", n, correlation
FROM c WHERE correlation IS NOT NULL ORDER BY rank LIMIT 10
"""

# Reference SQL (DuckDB): commonest aircraft types and routes among legs above the 0.9 trip-time quantile.
LONG_FLIGHT_PROFILE_SQL = LEGS_DEDUPED_CTE + r"""
, q AS (SELECT quantile_cont(CAST(FlightPlanTripDuration AS DOUBLE), 0.9) AS threshold FROM d
        WHERE FlightPlanTripDuration IS NOT NULL),
l AS (SELECT d.*, q.threshold FROM d, q WHERE d.FlightPlanTripDuration > q.threshold),
a AS (SELECT 'aircraft_type' AS kind, AircraftType AS value, count(*) AS n, any_value(threshold) AS threshold
      FROM l WHERE """ + _SENTINEL_FREE.format(c="AircraftType") + r""" GROUP BY 2 ORDER BY n DESC, value LIMIT 5),
r AS (SELECT 'route' AS kind, concat_ws('-', DepartureAirport, ActualArrivalAirport) AS value, count(*) AS n,
             any_value(threshold) AS threshold
      FROM l GROUP BY 2 ORDER BY n DESC, value LIMIT 5)
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY n DESC, value) AS INT) AS rank, value, n, threshold
FROM (SELECT * FROM a UNION ALL SELECT * FROM r)
"""

# Reference SQL (DuckDB): Gaussian kernel density of arrival delay on 200 points, Scott's bandwidth.
DELAY_DENSITY_SQL = LEGS_DEDUPED_CTE + r"""
, v AS (SELECT CAST(ArrivalDelayDifference AS DOUBLE) AS v FROM d WHERE ArrivalDelayDifference IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v),
p AS (SELECT n, lo, sd * pow(n, -0.2) AS h, (hi - lo) / 199 AS step FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT i, p.lo + i * p.step AS x, p.h, p.n FROM p, (SELECT unnest(range(0, 200)) AS i))
SELECT CAST(g.i + 1 AS INT) AS point, g.x, sum(exp(-pow(g.x - v.v, 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi()))
       AS density
FROM g, v GROUP BY g.i, g.x, g.h, g.n
"""
