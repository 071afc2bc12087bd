"""Column expressions that turn raw text cells into typed values.

Every function returns Spark column expressions, so cleaning stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" rather than a broken value: the blank and
# dash markers plus the usual spreadsheet and pandas spellings of NA.
MISSING_TOKENS = ("-", "N/A", "NA", "n/a", "NaN", "nan", "null", "NULL", "None", "<NA>", "#N/A")

# A plain decimal number, and the same with an exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
SCI_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"
INTEGER = r"^[+-]?[0-9]+$"
# A plain number that has what the strip rule removes around it only.
FRAMED_NUMBER = r"^{strip}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)){strip}*\z"

# Strip rules: by default letters and white space go; for speeds, all but digits, '.' and '-'.
STRIP_LETTERS = r"[A-Za-z\s]"
STRIP_NON_NUMERIC = r"[^0-9.\-]"

# Boolean vocabularies (lower-case, after trimming).
CHURN_TRUE = ("true", "t", "yes", "1", "1.0")
CHURN_FALSE = ("false", "f", "no", "0", "0.0")
RESULT_TRUE = ("pass", "passed", "ok", "success", "true", "1", "yes")
STATUS_TRUE = ("live", "active", "true", "1", "yes", "operational", "ok")


# The white space characters trimmed from cells: the set a regular-expression \s matches
# (space, tab, newline, vertical tab, form feed, carriage return).
WHITESPACE = " \t\n\x0b\f\r"


def strip_ws(c: Column) -> Column:
    """Trim all leading and trailing white space, tabs and newlines included."""
    return F.btrim(c, F.lit(WHITESPACE))


def is_missing(c: Column) -> Column:
    """Null, blank, or one of the missing-value spellings."""
    return c.isNull() | (strip_ws(c) == "") | c.isin(*MISSING_TOKENS)


def parse_number(c: Column, strip: str = STRIP_LETTERS) -> tuple[Column, Column]:
    """Parse a dirty numeric cell; returns (value as double, destroyed flag).

    Commas become dots; well-formed scientific notation parses as is; else the
    strip rule removes unit letters and spaces and the rest must be a plain
    number. A present cell that yields no number is destroyed. Nearly all cells
    hold a number with at most a unit, which one pattern finds.
    """
    missing = is_missing(c)
    dotted = F.replace(c, F.lit(","), F.lit("."))
    framed = F.regexp_extract(dotted, FRAMED_NUMBER.format(strip=strip), 1).try_cast("double")
    trimmed = strip_ws(dotted)
    stripped = F.regexp_replace(dotted, strip, "")
    other = (
        F.when(missing, F.lit(None).cast("double"))
        .when(trimmed.rlike(SCI_NUMBER), trimmed.try_cast("double"))
        .when(stripped.rlike(PLAIN_NUMBER), stripped.try_cast("double"))
    )
    value = F.coalesce(framed, other)
    return value, value.isNull() & ~missing


def to_integer(value: Column, type_name: str = "int") -> Column:
    """Integer part of a parsed double (truncation toward zero); null on overflow."""
    return value.try_cast(type_name)


def parse_churn(c: Column) -> tuple[Column, Column]:
    """Strict boolean: known spellings map to true/false, missing to false, others are destroyed."""
    t = F.lower(strip_ws(c))
    value = (
        F.when(c.isNull() | (t == ""), F.lit(False))
        .when(t.isin(*CHURN_TRUE), F.lit(True))
        .when(t.isin(*CHURN_FALSE), F.lit(False))
    )
    return value, value.isNull()


def flag_tokens(c: Column, true_tokens: tuple[str, ...]) -> Column:
    """Lenient boolean: listed tokens are true, anything else (null included) false."""
    return F.coalesce(F.lower(strip_ws(c)).isin(*true_tokens), F.lit(False))


def clip(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp to [lo, hi]; null stays null (unlike least/greatest, which skip nulls)."""
    out = c
    if lo is not None and hi is not None:
        return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)
    if lo is not None:
        out = F.when(c < lo, F.lit(lo)).otherwise(c)
    if hi is not None:
        out = F.when(c > hi, F.lit(hi)).otherwise(c)
    return out


def round_half_away(c: Column, places: int = 2) -> Column:
    """Round half away from zero, and clear negative zero."""
    scale = 10.0**places
    return F.signum(c) * F.floor(F.abs(c) * scale + 0.5) / scale + F.lit(0.0)


# Rounded means are taken over values scaled to integers of this many parts per unit: integer
# sums are exact in any order, so a mean does not depend on how rows are partitioned.
MEAN_SCALE = 1_000_000


def _scaled(c: Column) -> Column:
    return F.round(c * float(MEAN_SCALE)).cast("decimal(20,0)")


def exact_mean(c: Column) -> Column:
    """Aggregate mean of non-null values as they are; decimal sums make it independent of summation order."""
    n = F.count(c)
    return F.when(n > 0, F.sum(c.cast("decimal(38,18)")).cast("double") / n.cast("double"))


def exact_rounded_mean(c: Column, places: int = 2) -> Column:
    """Aggregate mean rounded half away from zero, computed in exact integer arithmetic."""
    s = F.sum(_scaled(c))
    n = F.count(c)
    unit = MEAN_SCALE // 10**places
    num = F.abs(s) * 2 + n * unit
    den = n * (2 * unit)
    q = ((num - F.pmod(num, den)) / den).cast("bigint")
    return F.when(n > 0, F.signum(s) * q / float(10**places) + F.lit(0.0))


def _seconds_to_ms(sec: Column, frac: Column) -> Column:
    """Seconds plus a fraction text cut (not rounded) to milliseconds, as decimal(8,3)."""
    ms = F.when(frac == "", F.lit("0")).otherwise(F.substring(F.rpad(frac, 3, "0"), 1, 3))
    sec = F.when(sec == "", F.lit("0")).otherwise(sec)
    return (sec.try_cast("decimal(8,3)") + ms.try_cast("decimal(8,3)") / 1000).cast("decimal(8,3)")


ISO_STAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?$"
FULL_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?\z"
SLASH_STAMP = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?$"


def _stamp(y: Column, mo: Column, d: Column, h: Column, mi: Column, sec: Column, frac: Column) -> Column:
    """A timestamp_ntz from text parts (missing time parts are 0), cut to milliseconds; null if invalid."""

    def num(x: Column) -> Column:
        return F.coalesce(x.try_cast("int"), F.lit(0))

    frac_txt = F.coalesce(frac, F.lit(""))
    seconds = F.when(num(sec) < 60, _seconds_to_ms(F.coalesce(sec, F.lit("0")), frac_txt))
    return F.try_make_timestamp_ntz(y.try_cast("int"), mo.try_cast("int"), d.try_cast("int"), num(h), num(mi), seconds)


def parse_log_time(c: Column) -> Column:
    """Mixed-format timestamp cut to milliseconds, as timestamp_ntz; null when unparseable.

    Accepts a full ISO-like date with optional time and fraction (space or 'T'),
    else month-first 'MM/DD/YYYY', else day-first 'DD/MM/YYYY'. A bare year or
    bare time is not a date and gives null. A full ISO-like text is cast as it
    is; others are validated by one pattern per form and split into their parts.
    """
    t = strip_ws(c)
    full = F.when(t.rlike(FULL_STAMP), F.substring(t, 1, len("2026-01-20 00:00:00.000")).try_cast("timestamp_ntz"))
    parts = F.split(t, r"[-/ T:.]")

    def p(i: int) -> Column:
        return F.get(parts, i)

    iso_ts = F.when(t.rlike(ISO_STAMP), _stamp(p(0), p(1), p(2), p(3), p(4), p(5), p(6)))
    month_first = _stamp(p(2), p(0), p(1), p(3), p(4), p(5), p(6))
    day_first = _stamp(p(2), p(1), p(0), p(3), p(4), p(5), p(6))
    slash_ts = F.when(t.rlike(SLASH_STAMP), F.coalesce(month_first, day_first))
    return F.coalesce(full, iso_ts, slash_ts)


ISO_INSTANT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,9}))?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?$"
)


def parse_iso_instant(c: Column) -> Column:
    """ISO-8601 date-time with optional fraction and zone ('Z' or +hh:mm; none is UTC), as a timestamp."""
    t = strip_ws(c)
    ok = t.rlike(ISO_INSTANT)
    day = F.regexp_extract(t, ISO_INSTANT, 1)
    clock = F.regexp_extract(t, ISO_INSTANT, 2)
    frac = F.regexp_extract(t, ISO_INSTANT, 3)
    zone = F.regexp_extract(t, ISO_INSTANT, 4)
    micros_txt = F.substring(F.rpad(F.when(frac == "", F.lit("0")).otherwise(frac), 6, "0"), 1, 6)
    # the clock is read as UTC whatever the session's zone; the text's own offset is taken off below
    local = F.try_to_timestamp(F.concat(day, F.lit(" "), clock, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    digits = F.regexp_replace(zone, ":", "")
    offset_s = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(
        F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(digits, 2, 2).try_cast("int") * 3600 + F.substring(digits, 4, 2).try_cast("int") * 60)
    )
    micros = F.unix_micros(local) + micros_txt.try_cast("bigint") - offset_s.cast("bigint") * 1_000_000
    return F.when(ok, F.timestamp_micros(micros))


def utc_hour(c: Column) -> Column:
    """The UTC hour in which an instant falls, whatever the session's time zone."""
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def sphere_distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres by the spherical law of cosines (R = 6,371 km), clamped."""
    r1, r2 = F.radians(lat1), F.radians(lat2)
    c = F.sin(r1) * F.sin(r2) + F.cos(r1) * F.cos(r2) * F.cos(F.radians(lon2) - F.radians(lon1))
    return F.lit(6371000.0) * F.acos(F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0)))


def zone_label(lat: Column, lon: Column, lat0: float = 39.75, lon0: float = -8.80) -> Column:
    """Storm-map quadrant; strict comparisons put boundary points south and west."""
    ns = F.when(lat > lat0, F.lit("Norte")).otherwise(F.lit("Sul"))
    ew = F.when(lon > lon0, F.lit("-Leste")).otherwise(F.lit("-Oeste"))
    return F.concat(ns, ew)
