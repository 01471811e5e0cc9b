"""Decoding of observation (METAR) and forecast (TAF) report text into weather features.

The rules follow the public code forms (WMO FM 15 and FM 51): wind in knots,
visibility and vertical visibility in metres and feet, cloud base in feet,
temperature in degrees Celsius and pressure in hPa. Every rule is a native
column expression over the report's words (``split`` plus higher-order
``filter`` / ``exists``), so decoding stays inside whole-stage code generation.
Unreadable or empty input decodes to nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KT_PER_MPS = 1.943844
HPA_PER_INHG = 33.8639
M_PER_SM = 1609.34

# Present-weather words: optional intensity or proximity, descriptor, phenomena.
WEATHER_WORD = (r"^(\+|-|VC)?(MI|PR|BC|DR|BL|SH|TS|FZ)*"
                r"((DZ|RA|SN|SG|IC|PL|GR|GS|UP|BR|FG|FU|VA|DU|SA|HZ|PY|PO|SQ|FC|SS|DS)+)?$")
# Phenomenon flags and the codes that set them.
PHENOMENA = {
    "precipitation": r"(DZ|RA|SN|SG|IC|PL|GR|GS|UP)",
    "obscuration": r"(BR|FG|FU|VA|DU|SA|HZ|PY)",
    "other": r"(PO|SQ|FC|SS|DS)",
    "thunderstorms": r"TS",
    "freezing": r"FZ",
    "showers": r"SH",
    "snow": r"(SN|SG)",
    "ice": r"(IC|PL)",
    "hail": r"(GR|GS)",
    "fog": r"FG",
}
# Cloud cover codes and their octas.
CLOUD_OCTAS = {"FEW": 2.0, "SCT": 4.0, "BKN": 7.0, "OVC": 8.0}
# Sixteen compass points, clockwise from north.
COMPASS = ("N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW")

METAR_FEATURES = (
    "wind_speed", "wind_gust", "wind_compass", "wind_shear", "visibility_distance", "visibility_cavok",
    "clouds_height", "clouds_amount", "clouds_vertical_visibility", "clouds", "temperature_temperature",
    "temperature_dewpoint", "pressure", "precipitation", "obscuration", "other", "thunderstorms", "freezing",
    "showers", "snow", "ice", "hail", "fog",
)


def _first(words: Column, pattern: str) -> Column:
    return F.try_element_at(F.filter(words, lambda w: w.rlike(pattern)), F.lit(1))


def _num(text: Column, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit("")).cast("double")


def body_words(report: Column) -> Column:
    """Upper-cased words of the report before any trend or remark section."""
    body = F.regexp_replace(F.regexp_replace(F.upper(report), r"\s*=\s*$", ""), r"\s+", " ")
    body = F.regexp_replace(body, r"\s(RMK|NOSIG|BECMG|TEMPO|PROB\d{2})(\s.*)?$", "")
    return F.split(F.trim(body), " ")


def wind(words: Column) -> dict[str, Column]:
    pat = r"^(\d{3}|VRB)(\d{2,3})(G(\d{2,3}))?(KT|MPS)$"
    w = _first(words, pat)
    factor = F.when(F.regexp_extract(w, pat, 5) == "MPS", F.lit(KT_PER_MPS)).otherwise(F.lit(1.0))
    direction = F.regexp_extract(w, pat, 1)
    deg = F.when(direction.rlike(r"^\d{3}$"), direction.cast("double"))
    idx = (F.floor((deg + F.lit(11.25)) / F.lit(22.5)) % 16).cast("int")
    compass = F.when(direction == "VRB", F.lit("VRB")).when(deg.isNotNull(), F.try_element_at(
        F.array(*[F.lit(c) for c in COMPASS]), idx + 1))
    return {
        "wind_speed": _num(w, pat, 2) * factor,
        "wind_gust": _num(w, pat, 4) * factor,
        "wind_compass": compass,
        "wind_degrees": deg,
        "wind_shear": F.exists(words, lambda x: x.startswith("WS")),
    }


def mile_distance(text: Column) -> Column:
    """Metres of a visibility in statute miles: whole (10SM), fractional (1/2SM, 1 1/2SM) or a bound (P6SM, M1/4SM)."""
    pattern = r"(?:^|\s)(?:(\d{1,2}) (?=\d+/))?[PM]?(\d{1,2})(?:/(\d{1,2}))?SM(?:\s|$)"
    whole, top, bottom = (_num(text, pattern, i) for i in (1, 2, 3))
    return (F.coalesce(whole, F.lit(0.0)) + F.try_divide(top, F.coalesce(bottom, F.lit(1.0)))) * F.lit(M_PER_SM)


def visibility(words: Column) -> dict[str, Column]:
    cavok = F.array_contains(words, "CAVOK")
    metres = _num(_first(words, r"^\d{4}(NDV)?$"), r"^(\d{4})")
    sm = mile_distance(F.array_join(words, " "))
    dist = F.when(cavok, F.lit(10000.0)).otherwise(
        F.when(metres == 9999, F.lit(10000.0)).otherwise(F.coalesce(metres, sm)))
    return {"visibility_distance": dist, "visibility_cavok": cavok}


def clouds(words: Column) -> dict[str, Column]:
    layers = F.filter(words, lambda w: w.rlike(r"^(FEW|SCT|BKN|OVC)\d{3}"))
    lowest = F.try_element_at(layers, F.lit(1))
    amount = F.regexp_extract(lowest, r"^(FEW|SCT|BKN|OVC)", 1)
    octas = F.create_map(*[x for k, v in CLOUD_OCTAS.items() for x in (F.lit(k), F.lit(v))])
    vv = _num(_first(words, r"^VV\d{3}$"), r"^VV(\d{3})$") * 100
    return {
        "clouds_height": _num(lowest, r"^(FEW|SCT|BKN|OVC)(\d{3})", 2) * 100,
        "clouds_amount": F.try_element_at(octas, amount),
        "clouds_vertical_visibility": vv,
        "clouds": (F.size(layers) > 0) | vv.isNotNull(),
    }


def temperature_pressure(words: Column) -> dict[str, Column]:
    tpat = r"^(M?\d{2})/(M?\d{2})?$"
    t = _first(words, tpat)

    def signed(text: Column) -> Column:
        return F.when(text.startswith("M"), -F.substring(text, 2, 2).cast("double")).otherwise(
            F.nullif(text, F.lit("")).cast("double"))

    q = _first(words, r"^Q\d{4}$")
    a = _first(words, r"^A\d{4}$")
    pressure = F.coalesce(_num(q, r"^Q(\d{4})$"), _num(a, r"^A(\d{4})$") / 100 * F.lit(HPA_PER_INHG))
    return {
        "temperature_temperature": signed(F.regexp_extract(t, tpat, 1)),
        "temperature_dewpoint": signed(F.regexp_extract(t, tpat, 2)),
        "pressure": pressure,
    }


def phenomena(words: Column) -> dict[str, Column]:
    # Station names can read like weather; the groups start after the time.
    time = F.array_position(F.transform(words, lambda w: w.rlike(r"^\d{6}Z?$")), True)
    groups = F.slice(words, F.greatest(time, F.lit(1)).cast("int") + 1, F.greatest(F.size(words), F.lit(0)))
    wx = F.filter(groups, lambda w: w.rlike(WEATHER_WORD) & (F.length(w) >= 2) & ~w.rlike(r"^\d"))

    def has(code: str):
        return lambda w: F.regexp_replace(w, r"^(\+|-|VC)", "").rlike(code)

    return {name: F.exists(wx, has(code)) for name, code in PHENOMENA.items()}


def decode_metar(report: Column, words: Column | None = None) -> dict[str, Column]:
    """The observation features of one report column; all null when the report is null or blank.

    ``words`` may be a column already holding ``body_words(report)`` so that the
    split is computed once per row.
    """
    words = body_words(report) if words is None else words
    feats = {**wind(words), **visibility(words), **clouds(words), **temperature_pressure(words), **phenomena(words)}
    usable = report.isNotNull() & (F.size(F.filter(words, lambda w: w != "")) >= 2)
    return {k: F.when(usable, feats[k]) for k in METAR_FEATURES}


def place_features(df, report_col: str, features: dict[str, Column], before: str | None = None):
    """Add features prefixed by the report column name less ``_report``, before a named column if present."""
    prefix = report_col[: -len("_report")] if report_col.endswith("_report") else report_col
    new = [v.alias(f"{prefix}_{k}") for k, v in features.items()]
    cols = [F.col(f"`{c}`") for c in df.columns]
    if before and before in df.columns:
        i = df.columns.index(before)
        return df.select(*cols[:i], *new, *cols[i:])
    return df.select(*cols, *new)


# ---------------------------------------------------------------- forecasts

def _resolve_day(day: Column, hour: Column, minute: Column, ref: Column) -> Column:
    """The instant of day/hour/minute in the month of ``ref``, moved a month when the day is far off."""
    month_start = F.date_trunc("MONTH", ref)
    ref_day = F.dayofmonth(ref)
    shift = F.when(day - ref_day > 15, -1).when(ref_day - day > 15, 1).otherwise(0)
    start = F.to_timestamp(F.add_months(F.to_date(month_start), shift))
    return start + F.make_dt_interval(day - 1, hour, minute, F.lit(0))


def taf_groups(report: Column) -> Column:
    """The forecast split into change groups: the base group, then FM, BECMG, TEMPO and PROB groups."""
    text = F.regexp_replace(F.upper(F.trim(report)), r"\s+", " ")
    text = F.regexp_replace(text, r"^(TAF\s)?((AMD|COR)\s)?", "")
    marked = F.regexp_replace(text, r"\s(?=(FM\d{6}|BECMG|TEMPO|PROB\d{2})\b)", "|")
    return F.split(marked, r"\|")


def decode_taf_at(report: Column, at: Column) -> dict[str, Column]:
    """Wind speed (kt), visibility (m) and cloud base (ft) prevailing at instant ``at``.

    The last FM group that has started, or else the base group, gives the
    conditions; BECMG groups after it that have completed override them element
    by element. TEMPO and PROB groups are ignored, and CAVOK and the codes for no
    cloud end earlier layers. Outside the validity period all are null.
    """
    groups = taf_groups(report)
    base = F.try_element_at(groups, F.lit(1))
    vpat = r"\b(\d{2})(\d{2})/(\d{2})(\d{2})\b"
    v_start = _resolve_day(_num(base, vpat, 1).cast("int"), _num(base, vpat, 2).cast("int"), F.lit(0), at)
    v_end = _resolve_day(_num(base, vpat, 3).cast("int"), _num(base, vpat, 4).cast("int"), F.lit(0), at)

    def applies(g: Column) -> Column:
        fm = r"^FM(\d{2})(\d{2})(\d{2})"
        fm_t = _resolve_day(F.regexp_extract(g, fm, 1).cast("int"), F.regexp_extract(g, fm, 2).cast("int"),
                            F.regexp_extract(g, fm, 3).cast("int"), at)
        bpat = r"^BECMG (\d{2})(\d{2})/(\d{2})(\d{2})"
        b_end = _resolve_day(F.regexp_extract(g, bpat, 3).cast("int"), F.regexp_extract(g, bpat, 4).cast("int"),
                             F.lit(0), at)
        return (F.when(g.rlike(fm), fm_t <= at).when(g.rlike(bpat), b_end <= at)
                .when(g.rlike(r"^(TEMPO|PROB)"), F.lit(False)).otherwise(F.lit(True)))

    started = F.filter(groups, applies)
    # An FM group replaces everything before it.
    newest = F.array_max(F.transform(started, lambda g, i: F.when(g.rlike(r"^FM\d{6}"), i + 1).otherwise(1)))
    live = F.slice(started, F.coalesce(newest, F.lit(1)), F.greatest(F.size(started), F.lit(0)))

    def last_value(pattern: str, group: int, scale: float = 1.0) -> Column:
        vals = F.transform(live, lambda g: F.nullif(F.regexp_extract(g, pattern, group), F.lit("")))
        stated = F.filter(vals, lambda x: x.isNotNull())
        return F.when(F.size(stated) > 0, F.try_element_at(stated, F.lit(-1)).cast("double") * F.lit(scale))

    wind_speed = last_value(r"\b(\d{3}|VRB)(\d{2,3})(G\d{2,3})?KT\b", 2)
    vis_text = F.when(F.size(live) > 0, F.try_element_at(F.filter(F.transform(live, lambda g: F.when(
        g.rlike(r"\bCAVOK\b"), F.lit("10000")).otherwise(F.coalesce(
            F.nullif(F.regexp_extract(g, r"\s(\d{4})(\s|$)", 1), F.lit("")), mile_distance(g).cast("string")))), lambda x: x.isNotNull()), F.lit(-1)))
    vis = F.when(vis_text == "9999", F.lit(10000.0)).otherwise(vis_text.cast("double"))
    layers = F.filter(F.transform(live, lambda g: F.when(g.rlike(r"\b(CAVOK|NSC|SKC|NCD|CLR)\b"), F.lit("none")).otherwise(
        F.nullif(F.regexp_extract(g, r"\b(FEW|SCT|BKN|OVC)(\d{3})", 2), F.lit("")))), lambda x: x.isNotNull())
    cloud = F.nullif(F.try_element_at(layers, F.lit(-1)), F.lit("none")).cast("double") * 100
    inside = (at >= v_start) & (at < v_end) & report.isNotNull()
    return {
        "wind_speed": F.when(inside, wind_speed),
        "visibility_distance": F.when(inside, vis),
        "clouds_height": F.when(inside, cloud),
    }
