"""Profiles of flights: when and how they fly and how late they are, and how much fuel they burn against plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import config
from tarmac.functions.text import null_if_sentinel
from tarmac.plans.extracts import actual_fuel_masses_frame
from tarmac.plans.legs import LEG_ORDER_SQL, LEGS_DEDUPED_CTE, deduped_legs, leg_order_sql
from tarmac.sources.tables import table

# In the order of the table, in which they tell versions of a leg apart.
PROFILE_COLUMNS = ("DepartureAirport", "ActualArrivalAirport", "AircraftType", "FlightPlanArrivalRunway", "SOBT",
                   "BlockDelayDifference")


def flight_profile(spark: SparkSession, root: str, hub: str = config.HUB) -> DataFrame:
    """Legs and mean block delay per value of each attribute.

    Arrival hours and runways count arrivals at the hub, departure hours its
    departures, and the other attributes all legs. Each leg gives one row per
    attribute in its task, and the counts are summed before the shuffle.
    """
    arrives, leaves = F.col("ActualArrivalAirport") == hub, F.col("DepartureAirport") == hub
    attributes = {
        "arrival_hour": F.when(arrives, F.hour("AIBT").cast("string")),
        "departure_hour": F.when(leaves, F.hour("SOBT").cast("string")),
        "weekday": F.date_format("SOBT", "EEEE"),
        "month": F.month("SOBT").cast("string"),
        "arrival_runway": F.when(arrives, null_if_sentinel("FlightPlanArrivalRunway")),
        "aircraft_type": null_if_sentinel("AircraftType"),
    }
    values = F.array(*(F.struct(F.lit(name).alias("attribute"), value.alias("value")) for name, value in attributes.items()))
    return deduped_legs(spark, root, *PROFILE_COLUMNS).select("BlockDelayDifference", F.inline(values)).where(
        F.col("value").isNotNull()).groupBy("attribute", "value").agg(
        F.count("*").alias("n"), F.avg("BlockDelayDifference").alias("mean_block_delay"))


def fuel_deviation(legs: DataFrame, plans: DataFrame, actuals: DataFrame) -> DataFrame:
    """Planned and burnt fuel per aircraft type, over legs that have both.

    The plan is a leg's latest version, even where that lacks a weight: an
    older version never stands in for it. A leg counts once for each type that
    its rows name.
    """
    planned = plans.groupBy("FlightLegUtcLegId").agg(
        F.max_by(F.struct((F.col("TripFuel") + F.col("TaxiOutFuel")).alias("kg")), "FlightPlanVersion")["kg"].alias("planned"))
    burnt = actual_fuel_masses_frame(actuals).select("FlightLegUtcLegId", F.col("block_kg").alias("burnt"))
    flown = legs.select("FlightLegUtcLegId", null_if_sentinel("AircraftType").alias("aircraft_type")).dropna().distinct()
    both = flown.join(planned.dropna(), "FlightLegUtcLegId").join(burnt.dropna(), "FlightLegUtcLegId")
    sums = both.groupBy("aircraft_type").agg(
        F.count("*").alias("legs"), F.sum("planned").alias("planned_kg"), F.sum("burnt").alias("burnt_kg"),
        F.avg((F.col("burnt") > F.col("planned")).cast("double")).alias("over_plan_share"))
    deviation = F.try_divide(100.0 * (F.col("burnt_kg") - F.col("planned_kg")), F.col("planned_kg").cast("double"))
    return sums.select("aircraft_type", "legs", "planned_kg", "burnt_kg", deviation.alias("deviation_pct"), "over_plan_share")


def fuel_plan_deviation(spark: SparkSession, root: str) -> DataFrame:
    """How far each aircraft type burns more or less than planned."""
    return fuel_deviation(table(spark, root, "legs"), table(spark, root, "plans"), table(spark, root, "fuel_actuals"))


# Reference SQL (DuckDB): one SELECT per attribute over the deduplicated legs.
FLIGHT_PROFILE_SQL = LEGS_DEDUPED_CTE.replace(LEG_ORDER_SQL, leg_order_sql(PROFILE_COLUMNS)) + r""", v AS (
  SELECT 'arrival_hour' AS attribute, CAST(hour(AIBT) AS VARCHAR) AS value, BlockDelayDifference AS delay
  FROM d WHERE ActualArrivalAirport = 'LHI'
  UNION ALL SELECT 'departure_hour', CAST(hour(SOBT) AS VARCHAR), BlockDelayDifference FROM d WHERE DepartureAirport = 'LHI'
  UNION ALL SELECT 'weekday', dayname(SOBT), BlockDelayDifference FROM d
  UNION ALL SELECT 'month', CAST(month(SOBT) AS VARCHAR), BlockDelayDifference FROM d
  UNION ALL SELECT 'arrival_runway', FlightPlanArrivalRunway, BlockDelayDifference FROM d
  WHERE ActualArrivalAirport = 'LHI' AND NOT regexp_full_match(FlightPlanArrivalRunway, '\s*|NULL|None|NaN')
  UNION ALL SELECT 'aircraft_type', AircraftType, BlockDelayDifference FROM d
  WHERE NOT regexp_full_match(AircraftType, '\s*|NULL|None|NaN')
)
SELECT attribute, value, count(*) AS n, avg(delay) AS mean_block_delay FROM v WHERE value IS NOT NULL GROUP BY ALL
"""

# Reference SQL (DuckDB): planned against burnt fuel per aircraft type.
FUEL_PLAN_DEVIATION_SQL = r"""
WITH p AS (
  SELECT FlightLegUtcLegId AS leg, TripFuel + TaxiOutFuel AS planned FROM plans
  QUALIFY row_number() OVER (PARTITION BY FlightLegUtcLegId ORDER BY FlightPlanVersion DESC) = 1
), a AS (
  SELECT FlightLegUtcLegId AS leg, CAST(round(BlockConsumpt * FuelDensityKGLT) AS BIGINT) AS burnt FROM fuel_actuals
), l AS (
  SELECT DISTINCT FlightLegUtcLegId AS leg, AircraftType AS aircraft_type FROM legs
  WHERE NOT regexp_full_match(AircraftType, '\s*|NULL|None|NaN')
)
SELECT aircraft_type, count(*) AS legs, sum(planned) AS planned_kg, sum(burnt) AS burnt_kg,
       100 * (sum(burnt) - sum(planned)) / nullif(sum(planned), 0) AS deviation_pct,
       avg(CASE WHEN burnt > planned THEN 1.0 ELSE 0.0 END) AS over_plan_share
FROM l JOIN p USING (leg) JOIN a USING (leg) WHERE planned IS NOT NULL AND burnt IS NOT NULL GROUP BY aircraft_type
"""
