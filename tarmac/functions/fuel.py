"""Column expressions for planned and recorded fuel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Additional-fuel reasons with a weight and a duration column in the plans table.
REASONS = {
    "opn": ("AdditionalFuelWeightOPN", "AdditionalFuelDurationSecondsReasonOPN"),
    "atc": ("AdditionalFuelWeightATC", "AdditionalFuelDurationSecondsReasonATC"),
    "wxx": ("AdditionalFuelWeightWXX", "AdditionalFuelDurationSecondsReasonWXX"),
    "dev": ("AdditionalFuelWeightDEV", "AdditionalFuelDurationSecondsReasonDEV"),
    "fob": ("AdditionalFuelWeightReasonFuelOnBoard", "AdditionalFuelDurationSecondsFuelOnBoard"),
}

# Weights summed into the additional fuel total.
ADDITIONAL_WEIGHTS = (
    "AdditionalFuelWeightOPN", "AdditionalFuelWeightATC", "AdditionalFuelWeightWXX", "AdditionalFuelWeightDEV",
    "AdditionalFuelWeightReasonFuelOnBoard", "AdditionalFuelWeightTankering", "ETOPSFuelWeight",
)

# Planned fuel by purpose, with its weight in kg and, where the plan gives one, its duration in seconds.
PLANNED = {
    "block": ("DepartureBlockFuel", None),
    "trip": ("TripFuel", None),
    "taxi": ("TaxiOutFuel", None),
    "contingency": ("ContingencyFuel", "ContingencyDurationSeconds"),
    "final_reserve": ("FinalReserveFuelWeightKG", "FinalReserveDurationSeconds"),
    "alternate": ("PrimaryAlternateAirportFuelWeightKG", "PrimaryAlternateAirportDurationSeconds"),
    "second_alternate": ("AlternateAirport2FuelWeightKG", "AlternateAirport2DurationSeconds"),
    "etops": ("ETOPSFuelWeight", None),
    "tankering": ("AdditionalFuelWeightTankering", None),
}


def holding_fuel_rate(fuel: str = "ContingencyFuel", seconds: str = "ContingencyDurationSeconds") -> Column:
    """Contingency fuel per second of contingency time, 4 decimals; null for a zero or null divisor."""
    return F.round(F.try_divide(F.col(fuel).cast("double"), F.col(seconds).cast("double")), 4)


def additional_fuel_total() -> Column:
    return sum((F.coalesce(F.col(c), F.lit(0)) for c in ADDITIONAL_WEIGHTS), F.lit(0)).cast("long")


def reason_components() -> dict[str, Column]:
    """Weight (null as 0) and duration in minutes (0 when the weight is null) per reason."""
    out = {}
    for name, (w, d) in REASONS.items():
        out[f"{name}_weight"] = F.coalesce(F.col(w), F.lit(0)).cast("long")
        out[f"{name}_duration_min"] = F.when(F.col(w).isNull(), F.lit(0.0)).otherwise(F.col(d) / F.lit(60.0))
    return out


#: What the planned amounts rest on: contingency statistics, policy, and corrections of the trip fuel.
PLAN_BASIS = {
    "contingency_90_kg": "ContingencyFuelWeightAt90", "contingency_95_kg": "ContingencyFuelWeightAt95",
    "contingency_99_kg": "ContingencyFuelWeightAt99", "contingency_policy": "ContingencyPolicyName",
    "performance_factor": "PerformanceFactor", "trip_correction_lighter_kg": "TripFuelCorrectionZeroFuelWeightMinus",
    "trip_correction_heavier_kg": "TripFuelCorrectionZeroFuelWeightPlus", "cruise_procedure": "CruiseProcedure",
}


def planned_fuel() -> list[Column]:
    """All fuel columns of a plan: kg and minutes by purpose and by reason, their total, the holding rate and their basis."""
    by_purpose = []
    for name, (weight, seconds) in PLANNED.items():
        by_purpose.append(F.col(weight).alias(f"planned_{name}_kg"))
        if seconds:
            by_purpose.append((F.col(seconds) / F.lit(60.0)).alias(f"planned_{name}_min"))
    by_reason = [c.alias(f"additional_{name}") for name, c in reason_components().items()]
    return [*by_purpose, *by_reason, additional_fuel_total().alias("additional_fuel_total"),
            holding_fuel_rate().alias("holding_fuel_rate"),
            *[F.col(column).alias(f"planned_{name}") for name, column in PLAN_BASIS.items()]]


def mass_kg(volume: str | Column, density: str | Column) -> Column:
    """Litres times kg per litre, rounded half away from zero to a whole kilogram."""
    v = F.col(volume) if isinstance(volume, str) else volume
    d = F.col(density) if isinstance(density, str) else density
    return F.round(v * d, 0).cast("long")
