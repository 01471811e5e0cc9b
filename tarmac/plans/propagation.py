"""Reactionary delay: where the lateness of an arrival began.

An aircraft that lands late often leaves late again. Each late arrival is
traced back over the aircraft's previous legs, for as long as they were late
too, to the leg that started the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.chains import chain_roots
from tarmac.session import written_stage
from tarmac.sources.tables import table


def late_arrivals(schedule: DataFrame) -> DataFrame:
    """Legs that landed at least a whole minute late, with the leg their aircraft flew before."""
    delay = F.timestamp_diff("MINUTE", F.col("ScheduledArrivalTimeUtc"), F.col("ActualArrivalTimeUtc"))
    return schedule.select(F.col("FlightLegUtcId").alias("flight_leg_key"), F.col("PreviousLegForAircraft").alias("previous_leg"),
                           delay.cast("long").alias("arrival_delay_min")).where("arrival_delay_min > 0")


def trace_delays(schedule: DataFrame) -> DataFrame:
    """Every late leg with the late leg its delay goes back to, that leg's delay and the steps between.

    A leg is its own root (depth 0) if its predecessor is unknown, was on time
    or has no arrival time. Legs whose predecessors form a closed loop have no root.
    """
    late = written_stage(late_arrivals(schedule), "late_legs")
    roots = chain_roots(late.select(F.col("flight_leg_key").alias("key"), F.col("previous_leg").alias("parent")))
    delay = late.select(F.col("flight_leg_key").alias("root"), F.col("arrival_delay_min").alias("root_delay_min"))
    traced = roots.join(delay, "root", "left").withColumnRenamed("key", "flight_leg_key")
    return traced.join(late, "flight_leg_key").select(
        "flight_leg_key", "arrival_delay_min", F.col("root").alias("root_leg"), "root_delay_min", F.col("depth").cast("int").alias("depth"))


def delay_propagation(spark: SparkSession, root: str) -> DataFrame:
    """The origin of every late arrival in the schedule."""
    return trace_delays(table(spark, root, "flight_schedule"))


# Reference SQL (DuckDB): walks from the legs that start a delay to the late legs that follow them.
DELAY_PROPAGATION_SQL = r"""
WITH RECURSIVE late AS (
  SELECT FlightLegUtcId AS leg, PreviousLegForAircraft AS prev,
         date_sub('minute', ScheduledArrivalTimeUtc, ActualArrivalTimeUtc) AS delay
  FROM flight_schedule WHERE date_sub('minute', ScheduledArrivalTimeUtc, ActualArrivalTimeUtc) > 0
), walk AS (
  SELECT leg, leg AS root, delay AS root_delay, 0 AS depth FROM late WHERE prev IS NULL OR prev NOT IN (SELECT leg FROM late)
  UNION ALL
  SELECT late.leg, walk.root, walk.root_delay, walk.depth + 1 FROM walk JOIN late ON late.prev = walk.leg
)
SELECT late.leg AS flight_leg_key, late.delay AS arrival_delay_min, walk.root AS root_leg,
       walk.root_delay AS root_delay_min, walk.depth AS depth
FROM late LEFT JOIN walk USING (leg)
"""
