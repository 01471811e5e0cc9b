"""Column expressions for runway, wind, visibility and distance features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUTE_MILE_M = 1609.34


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def runway_heading(runway: str | Column) -> Column:
    """First two characters as an integer times ten: ``18R`` is 180, ``6L`` is null."""
    head = F.substring(_col(runway), 1, 2)
    return F.when(head.rlike(r"^\d{2}$"), head.cast("int") * 10)


def wind_components(speed: str | Column, degrees: str | Column, heading: str | Column) -> dict[str, Column]:
    """Headwind, signed crosswind and absolute crosswind for wind against a runway heading."""
    delta = F.radians(_col(degrees) - _col(heading))
    along = _col(speed) * F.cos(delta)
    cross = _col(speed) * F.sin(delta)
    return {"headwind": along, "crosswind": cross, "abs_crosswind": F.abs(cross)}


def wind_direction_encoding(degrees: str | Column) -> dict[str, Column]:
    rad = F.radians(_col(degrees))
    return {"wind_dir_rad": rad, "wind_dir_sin": F.sin(rad), "wind_dir_cos": F.cos(rad)}


def visibility_metres(value: str | Column) -> Column:
    """``10SM`` is 16093.4 m, a plain number is kept, anything else (``1/2SM``, ``P6SM``) is null."""
    v = F.trim(_col(value))
    sm = F.regexp_extract(v, r"^(\d+(?:\.\d+)?)SM$", 1)
    return (
        F.when(v.rlike(r"^\d+(?:\.\d+)?SM$"), sm.cast("double") * F.lit(STATUTE_MILE_M))
        .when(v.rlike(r"^\d+(?:\.\d+)?$"), v.cast("double"))
        .otherwise(F.lit(None).cast(T.DoubleType()))
    )


def wind_category(speed: str | Column) -> Column:
    s = _col(speed)
    return (F.when(s.isNull(), "Unknown").when(s < 10, "Calm (<10kt)")
            .when(s < 20, "Moderate (10-20kt)").otherwise("Strong (>=20kt)"))


def distance_band_index(distance: str | Column, width: int = 500) -> Column:
    """Right-closed band index; zero is in band 0; negative or null gives null."""
    d = _col(distance)
    return F.when(d >= 0, F.greatest(F.ceil(d / F.lit(width)) - 1, F.lit(0)).cast("int"))


def distance_band_label(index: str | Column, width: int = 500) -> Column:
    i = _col(index)
    return F.format_string("%d-%d nm", i * width, (i + 1) * width)
