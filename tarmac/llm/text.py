"""Column expressions over document text shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\f\r"
_SPACES = r"[\x20\x09-\x0D]+"


def whole(text: Column) -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words between white space, an empty array for null or blank text."""
    stripped = F.btrim(whole(text), F.lit(SPACE))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, _SPACES))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def without(text: Column, characters: str) -> Column:
    """The text with every one of ``characters`` removed."""
    return F.translate(text, characters, "")
