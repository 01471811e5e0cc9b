"""Interval joins with a nearest pick, and as-of joins.

Catalyst has no range-join strategy, so an equi-join on the airport alone would
pair every flight with every observation of that airport (the hub holds a large
share of both). Instead both sides get a time bucket as large as the look-back
window: a flight's window [t - w, t] can only touch its own bucket and the one
before, so each observation is copied into its own bucket and the next and the
join runs on (airport, bucket) with the exact range as a residual condition.
The nearest candidate per flight and offset is chosen with ``min_by`` over a
total order, an aggregate that combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def bucketed_window_join(
    flights: DataFrame,
    observations: DataFrame,
    *,
    flight_station: str,
    flight_time: str,
    obs_station: str,
    obs_time: str,
    window_minutes: int,
) -> DataFrame:
    """Left join each flight to the observations of its station in [t - window, t].

    Flights without candidates keep one row with null observation columns.
    Observation column names must not clash with flight column names.
    """
    width = window_minutes * 60
    f = flights.withColumn("_bucket", F.floor(F.unix_seconds(F.col(flight_time)) / width))
    o = (
        observations.where(F.col(obs_time).isNotNull() & F.col(obs_station).isNotNull())
        .withColumn("_b0", F.floor(F.unix_seconds(F.col(obs_time)) / width))
        .withColumn("_bucket", F.explode(F.array(F.col("_b0"), F.col("_b0") + 1)))
        .drop("_b0")
        .withColumnRenamed(obs_station, "_obs_station")
    )
    cond = (
        (f["_bucket"] == o["_bucket"])
        & (f[flight_station] == o["_obs_station"])
        & (o[obs_time] >= f[flight_time] - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(window_minutes), F.lit(0)))
        & (o[obs_time] <= f[flight_time])
    )
    joined = f.join(o, cond, "left")
    return joined.drop(o["_bucket"]).drop(f["_bucket"]).drop("_obs_station")


def nearest_pick(order: Sequence[Column], payload: dict[str, Column], present: Column) -> Column:
    """``min_by`` of the payload struct over a total order; null when nothing is present."""
    key = F.when(present, F.struct(*order))
    return F.min_by(F.struct(*[v.alias(k) for k, v in payload.items()]), key)


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    *,
    left_time: str,
    right_time: str,
    by: Sequence[tuple[str, str]] = (),
    right_order: Sequence[Column] = (),
    payload: Sequence[str] = (),
) -> DataFrame:
    """For each left row, the latest right row with ``right_time <= left_time`` and equal ``by`` keys.

    Both sides are tagged and unioned. Within each (keys, day) a running
    ``last(..., ignorenulls)`` carries the latest right payload onto the left
    rows; right rows sort before left rows at equal times and ``right_order``
    breaks ties among right rows (the last in that order wins). The value that
    reaches a day from earlier days comes from a small table with one row per
    key and day, so a busy key is spread over its days instead of one task.
    Left rows without any earlier right row get nulls. The right time and the
    payload columns are appended under their own names.
    """
    lkeys = [lk for lk, _ in by]
    rkeys = [rk for _, rk in by]
    payload = list(payload)
    lcols = left.columns
    keys = [f"_k{i}" for i in range(len(by))]
    ords = [f"_o{i}" for i in range(len(right_order))]

    r_valid = F.col(right_time).isNotNull()
    for k in rkeys:
        r_valid = r_valid & F.col(k).isNotNull()
    r = right.where(r_valid).select(
        *[F.col(k).alias(n) for k, n in zip(rkeys, keys)],
        F.col(right_time).alias("_t"),
        *[o.alias(n) for o, n in zip(right_order, ords)],
        F.struct(F.col(right_time).alias("_rt"), *[F.col(c) for c in payload]).alias("_pay"),
    )
    l = left.select(
        *[F.col(k).alias(n) for k, n in zip(lkeys, keys)],
        F.col(left_time).alias("_t"),
        F.struct(*[F.col(c) for c in lcols]).alias("_left"),
    )
    pay_type = r.schema["_pay"].dataType
    left_type = l.schema["_left"].dataType
    rt = r.withColumn("_side", F.lit(0)).withColumn("_left", F.lit(None).cast(left_type))
    lt = l.withColumn("_side", F.lit(1)).withColumn("_pay", F.lit(None).cast(pay_type))
    for o, n in zip(right_order, ords):
        lt = lt.withColumn(n, F.lit(None).cast(r.schema[n].dataType))
    u = rt.unionByName(lt).withColumn("_day", F.to_date("_t"))

    order = [F.col("_t").asc_nulls_last(), F.col("_side").asc(), *[F.col(n).asc_nulls_first() for n in ords]]
    w = Window.partitionBy(*keys, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    u = u.withColumn("_in_day", F.last("_pay", ignorenulls=True).over(w)).where(F.col("_side") == 1)

    # One row per (key, day): the day's last right row, and the days that hold left rows.
    daily_last = r.withColumn("_day", F.to_date("_t")).groupBy(*keys, "_day").agg(
        F.max_by("_pay", F.struct("_t", *ords)).alias("_last")).withColumn("_src", F.lit(0))
    left_days = l.select(*keys, F.to_date("_t").alias("_day")).distinct().withColumn(
        "_last", F.lit(None).cast(pay_type)).withColumn("_src", F.lit(1))
    wd = Window.partitionBy(*keys).orderBy(F.col("_day").asc_nulls_last(), F.col("_src").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = (daily_last.unionByName(left_days)
             .withColumn("_prev", F.last("_last", ignorenulls=True).over(wd))
             .where(F.col("_src") == 1).select(*keys, "_day", "_prev"))
    out = u.join(carry, [*keys, "_day"], "left").withColumn("_carry", F.coalesce("_in_day", "_prev"))
    # A null left time matches nothing.
    out = out.withColumn("_carry", F.when(F.col("_t").isNotNull(), F.col("_carry")))
    return out.select(
        *[F.col("_left")[c].alias(c) for c in lcols],
        F.col("_carry._rt").alias(right_time),
        *[F.col("_carry")[c].alias(c) for c in payload],
    )
