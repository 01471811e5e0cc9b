"""Traffic series: movements per tumbling bin, zero-filled grids and look-back sums.

Series are keyed by (airport, direction) and indexed by bin number, so their
size grows with the time span, not with the number of flights. Look-back sums
run as row-frame windows over a dense grid; per-flight features join back on
(key, bin).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.config import BIN_SECONDS
from tarmac.functions.timecols import bin_index


def movements(legs: DataFrame, seconds: int = BIN_SECONDS) -> DataFrame:
    """(airport, direction, bin, leg key) for arrivals on SIBT and departures on SOBT."""
    arr = legs.select(F.col("ActualArrivalAirport").alias("airport"), F.lit("arrival").alias("direction"),
                      bin_index("SIBT", seconds).alias("bin"), F.col("FlightLegUtcId").alias("leg"))
    dep = legs.select(F.col("DepartureAirport").alias("airport"), F.lit("departure").alias("direction"),
                      bin_index("SOBT", seconds).alias("bin"), F.col("FlightLegUtcId").alias("leg"))
    return arr.unionByName(dep).where(F.col("airport").isNotNull() & F.col("bin").isNotNull())


def counts_per_bin(legs: DataFrame, seconds: int = BIN_SECONDS) -> DataFrame:
    """Distinct legs per (airport, direction, non-empty bin)."""
    return movements(legs, seconds).groupBy("airport", "direction", "bin").agg(
        F.countDistinct("leg").alias("n"))


def densify(counts: DataFrame, directions: Sequence[str] = ("arrival", "departure")) -> DataFrame:
    """Every bin of each airport's span (first to last non-empty bin over all directions), zero-filled."""
    busy = counts.groupBy("airport", "bin").agg(
        *[F.sum(F.when(F.col("direction") == d, F.col("n"))).alias(d) for d in directions])
    # Each non-empty bin brings the empty ones up to the next, so the grid is neither shuffled nor joined.
    following = F.lead("bin").over(Window.partitionBy("airport").orderBy("bin"))
    bins = busy.withColumn("_last", F.coalesce(following - 1, "bin")).withColumn("_bin", F.explode(F.sequence("bin", "_last")))
    filled = bins.select("airport", F.col("_bin").alias("bin"), *[
        F.coalesce(F.when(F.col("_bin") == F.col("bin"), F.col(d)), F.lit(0)).cast("long").alias(d) for d in directions])
    return filled.unpivot(["airport", "bin"], list(directions), "direction", "n").select("airport", "direction", "bin", "n")


def with_bin_start(df: DataFrame, seconds: int = BIN_SECONDS) -> DataFrame:
    return df.withColumn("bin_start", F.timestamp_seconds(F.col("bin") * F.lit(seconds)))


def rolling_sums(dense: DataFrame, windows: Sequence[int], keys: Sequence[str] = ("airport", "direction"),
                 bin_minutes: int = BIN_SECONDS // 60) -> DataFrame:
    """prev_w = sum of n over the ceil(w / bin) bins before each bin; null in the first bin."""
    w0 = Window.partitionBy(*keys).orderBy("bin")
    cols = {}
    for w in windows:
        m = math.ceil(w / bin_minutes)
        cols[f"prev_{w}"] = F.sum("n").over(w0.rowsBetween(-m, -1)).cast("long")
    return dense.withColumns(cols)


def sparse_previous(counts: DataFrame, k: int = 4, keys: Sequence[str] = ("airport",)) -> DataFrame:
    """Sum of n over the up to ``k`` previous non-empty bins; 0 for the first."""
    w = Window.partitionBy(*keys).orderBy("bin").rowsBetween(-k, -1)
    return counts.withColumn(f"prev{k}", F.coalesce(F.sum("n").over(w), F.lit(0)).cast("long"))
