"""Column expressions that turn exported text into typed values.

All of them are built-in Spark expressions (no Python UDF), so they stay inside
whole-stage code generation, and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order-line time formats: M/d/yyyy H:mm with optional :ss, and yyyy-MM-dd HH:mm:ss.
US_TIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-5][0-9]))?$"
ISO_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"
# ISO 8601 instant with optional seconds, fraction and zone (Z, +hh, +hh:mm or -hhmm).
ISO_INSTANT_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(?::([0-5][0-9])(?:[.,]([0-9]+))?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_POINT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """Integer text with surrounding blanks removed, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("bigint"))


def decimal_point_number(c: Column | str) -> Column:
    """Decimal text with a point (blanks trimmed) as double; commas, words and blanks give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_POINT_PATTERN), t.try_cast("double"))


def account_number(c: Column | str) -> Column:
    """Account text such as ``20417.0`` or ``20417`` as bigint; fractional or unreadable give NULL."""
    t = F.trim(_col(c))
    return F.when(
        t.rlike(WHOLE_DECIMAL_PATTERN),
        F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("bigint"),
    )


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def order_line_time(c: Column | str) -> Column:
    """Export time as TIMESTAMP_NTZ: ``M/d/yyyy H:mm[:ss]`` or ``yyyy-MM-dd HH:mm:ss``.

    Impossible calendar dates (2022-02-30) and any other text give NULL.  Each
    format is checked by one anchored pattern, then split once into its fields.
    """
    t = _col(c)
    parts = F.split(t, "[/: -]")

    def at(i: int) -> Column:
        return F.element_at(parts, i).try_cast("int")

    us_secs = F.when(F.size(parts) == 6, at(6)).otherwise(F.lit(0))
    us = F.try_make_timestamp_ntz(at(3), at(1), at(2), at(4), at(5), us_secs.cast("decimal(16,6)"))
    iso = F.try_make_timestamp_ntz(at(1), at(2), at(3), at(4), at(5), at(6).cast("decimal(16,6)"))
    return F.when(t.rlike(US_TIME_PATTERN), us).when(t.rlike(ISO_TIME_PATTERN), iso)


def utc_wall_time(c: Column | str) -> Column:
    """ISO 8601 text as the UTC wall-clock TIMESTAMP_NTZ.

    ``2021-07-12T12:00:00+02:00`` gives ``2021-07-12 10:00:00``; text without a
    zone is taken as UTC already; anything unreadable gives NULL.
    """
    t = F.trim(_col(c))
    p = ISO_INSTANT_PATTERN
    fraction = F.substring(F.regexp_extract(t, p, 7), 1, 6)  # finer parts of a second are cut off
    secs = F.concat(F.lit("0"), F.regexp_extract(t, p, 6), F.lit("."), fraction, F.lit("0")).cast("decimal(16,6)")
    local = F.try_make_timestamp_ntz(
        _part(t, p, 1), _part(t, p, 2), _part(t, p, 3), _part(t, p, 4), _part(t, p, 5), secs
    )
    zone = F.regexp_extract(t, p, 8)
    digits = F.regexp_replace(zone, r"[+:-]", "")
    offset_minutes = F.when(zone.isin("", "Z"), F.lit(0)).otherwise(
        F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(digits, 1, 2).cast("int") * 60 + F.coalesce(F.substring(digits, 3, 2).try_cast("int"), F.lit(0)))
    )
    shifted = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes)
    return F.when(t.rlike(p), shifted)


def json_whole_number(c: Column | str) -> Column:
    """A JSON scalar (number or numeric text) with no fractional part as bigint."""
    t = F.trim(_col(c))
    return F.when(
        t.rlike(r"^[+-]?[0-9]+(\.0*)?([eE][+]?[0-9]+)?$"),
        F.when(
            t.rlike(r"[eE]"),
            F.when(
                F.floor(t.try_cast("double")) == t.try_cast("double"),
                t.try_cast("double").try_cast("bigint"),
            ),
        ).otherwise(F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("bigint")),
    )


def json_number(c: Column | str) -> Column:
    """A JSON scalar (number or numeric text) as double, else NULL."""
    t = F.trim(_col(c))
    return F.when(
        t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double")
    )
