"""Column expressions over time: bins, differences and calendar features."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.config import BIN_SECONDS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bin_start(ts: str | Column, seconds: int = BIN_SECONDS) -> Column:
    """Start of the tumbling bin (aligned to the epoch, hence to the hour) holding ``ts``."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(secs / F.lit(seconds)) * F.lit(seconds))


def bin_index(ts: str | Column, seconds: int = BIN_SECONDS) -> Column:
    """Integer index of the tumbling bin holding ``ts``."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(seconds)).cast("long")


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero; nulls propagate."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def fractional_minutes(start: str | Column, end: str | Column) -> Column:
    """Minutes from ``start`` to ``end`` as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(60_000_000.0)


def observation_time(token: str | Column, ingested: str | Column) -> Column:
    """Instant of a ``DDHHMM`` token received at ``ingested``.

    Start of the ingest month, or of the previous month when DD exceeds the
    ingest day + 1, plus DD-1 days, HH hours and MM minutes (parts roll over).
    """
    tok = _col(token)
    ing = _col(ingested)
    dd = F.substring(tok, 1, 2).cast("int")
    hh = F.substring(tok, 3, 2).cast("int")
    mm = F.substring(tok, 5, 2).cast("int")
    month_start = F.date_trunc("MONTH", ing)
    base = F.when(dd > F.dayofmonth(ing) + 1,
                  F.to_timestamp(F.add_months(F.to_date(month_start), -1))).otherwise(month_start)
    offset = F.make_dt_interval(dd - 1, hh, mm, F.lit(0))
    return base + offset


WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def calendar_features(df: DataFrame, ts: str, prefix: str) -> DataFrame:
    """Hour, English weekday name and month of ``ts``."""
    return df.withColumns({
        f"{prefix}_hour": F.hour(ts),
        f"{prefix}_dayofweek": F.date_format(ts, "EEEE"),
        f"{prefix}_month": F.month(ts),
    })


def cyclic_time_features(df: DataFrame, ts: str, prefix: str) -> DataFrame:
    """Sine and cosine of hour/24, month/12 (January = 1) and weekday/7 (Monday = 0)."""
    two_pi = 2 * math.pi
    h = F.hour(ts)
    m = F.month(ts)
    d = F.weekday(ts)
    return df.withColumns({
        f"{prefix}_hour": h,
        f"{prefix}_dayofweek": F.date_format(ts, "EEEE"),
        f"{prefix}_month": m,
        f"{prefix}_hour_sin": F.sin(two_pi * h / 24),
        f"{prefix}_hour_cos": F.cos(two_pi * h / 24),
        f"{prefix}_month_sin": F.sin(two_pi * m / 12),
        f"{prefix}_month_cos": F.cos(two_pi * m / 12),
        f"{prefix}_dow_sin": F.sin(two_pi * d / 7),
        f"{prefix}_dow_cos": F.cos(two_pi * d / 7),
    })
