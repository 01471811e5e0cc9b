"""Column expressions over text: sentinels, keys and report normalisation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-cell placeholders that mean "no value" in the flight tables.
FLIGHT_SENTINELS = ("NULL", "None", "NaN")
# Whole-cell placeholders that mean "no value" in the hourly forecast tables.
FORECAST_SENTINELS = ("null", "None", "NaN", "[]")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_sentinel(c: str | Column, tokens: Iterable[str] = FLIGHT_SENTINELS, blank: bool = True) -> Column:
    """Null when the whole cell is a placeholder token, empty, or (optionally) only blanks."""
    col = _col(c)
    cond = col.isin(list(tokens))
    cond = cond | (col.rlike(r"^\s*$") if blank else (col == F.lit("")))
    return F.when(cond, F.lit(None).cast(T.StringType())).otherwise(col)


def null_sentinels(df: DataFrame, columns: Iterable[str] | None = None,
                   tokens: Iterable[str] = FLIGHT_SENTINELS, blank: bool = True) -> DataFrame:
    """Replace placeholder strings by null in the given (default: all) string columns."""
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = [c for c in (columns if columns is not None else df.columns) if c in strings]
    if not targets:
        return df
    tokens = list(tokens)
    return df.withColumns({c: null_if_sentinel(c, tokens, blank) for c in targets})


def pad_number(c: str | Column, width: int = 4) -> Column:
    """Left-pad a number's text with zeros to ``width``; longer text is kept whole."""
    text = _col(c).cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def flight_key(date: str | Column, carrier: str | Column, number: str | Column,
               origin: str | Column, suffix: str | Column | None = None) -> Column:
    """``yyyy-MM-dd|carrier|NNNN|suffix|origin``; null when any part is null."""
    sfx = F.lit("") if suffix is None else _col(suffix)
    return F.concat(
        F.date_format(_col(date), "yyyy-MM-dd"), F.lit("|"), _col(carrier), F.lit("|"),
        pad_number(number), F.lit("|"), sfx, F.lit("|"), _col(origin),
    )


def nullif_empty(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast(T.StringType())).otherwise(c)


def observation_token(report: str | Column, allow_z: bool = False) -> Column:
    """The ``DDHHMM`` token after a four-character word, or null.

    The primary feed's pattern needs a blank right after the six digits, so the
    standard ``DDHHMMZ`` form is rejected unless ``allow_z``.
    """
    pattern = r"\w{4}\s+(\d{6})Z?\s" if allow_z else r"\w{4}\s+(\d{6})\s"
    return nullif_empty(F.regexp_extract(_col(report), pattern, 1))


def normalize_metar(report: str | Column) -> Column:
    """Drop the Z of the first ``DDHHMMZ`` token, collapse blanks, trim, upper-case."""
    c = _col(report)
    c = F.regexp_replace(c, r"(?s)^(.*?)\b(\d{6})Z\b", "$1$2")
    c = F.regexp_replace(c, r"\s+", " ")
    return F.upper(F.trim(c))


def normalize_taf(report: str | Column) -> Column:
    """Upper-case, drop a leading TAF, drop the issue time after a leading station code, collapse blanks, trim."""
    c = F.upper(_col(report))
    c = F.regexp_replace(c, r"^TAF\s+", "")
    c = F.regexp_replace(c, r"^([A-Z]{4})\s+\d{6}Z\b", "$1")
    c = F.regexp_replace(c, r"\s+", " ")
    return F.trim(c)


def ensure_taf_prefix(report: str | Column) -> Column:
    """Prepend ``TAF `` unless the text starts with TAF; null stays null."""
    c = _col(report)
    return F.when(c.isNull(), F.lit(None).cast(T.StringType())).when(
        c.startswith("TAF"), c).otherwise(F.concat(F.lit("TAF "), c))
