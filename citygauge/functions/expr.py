"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Great-circle distances use a sphere of this radius, in metres.
EARTH_RADIUS_M = 6_378_100.0


def as_timestamp(value) -> Column:
    """A UTC timestamp literal from a string, datetime or Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value).cast(T.TimestampType())
    return F.to_timestamp(F.lit(str(value)))


def since(as_of, days: float = 0, hours: float = 0, seconds: float = 0) -> Column:
    """``as_of`` minus a duration, as a timestamp column."""
    micros = int(round((days * 86_400 + hours * 3_600 + seconds) * 1_000_000))
    return F.timestamp_micros(F.unix_micros(as_timestamp(as_of)) - F.lit(micros))


def norm_code(col) -> Column:
    """Sensor codes compare upper-cased without trailing spaces."""
    return F.upper(F.rtrim(F.col(col) if isinstance(col, str) else col))


def trim_name(col) -> Column:
    """Names compare without trailing spaces."""
    return F.rtrim(F.col(col) if isinstance(col, str) else col)


def exact_mean(total: Column, count: Column, scale: int) -> Column:
    """``total / count`` for a decimal total, rounded half up to ``scale`` places.

    The total is held as decimal(30,8) (decimal arithmetic at precision 38
    silently drops scale), so the quotient carries 16 places before the single
    rounding step: exact for groups of fewer than 10^(16 - scale) rows.
    """
    quotient = F.try_divide(total.cast(T.DecimalType(30, 8)), count.cast(T.DecimalType(20, 0)))
    return F.round(quotient, scale).cast(T.DecimalType(38, scale))


def rounded_decimal(value: Column, scale: int) -> Column:
    """A double as it is written, rounded half away from zero; null if it is no number or 10^20 and above."""
    return F.round(value.cast("string").try_cast(T.DecimalType(38, 18)), scale)


def pct(part: Column, whole: Column, scale: int) -> Column:
    """``100 * part / whole`` rounded half up, null when ``whole`` is 0."""
    quotient = F.try_divide(part.cast(T.DecimalType(20, 0)) * F.lit(100), whole.cast(T.DecimalType(20, 0)))
    return F.round(quotient, scale).cast(T.DecimalType(38, scale))


def minute_index(ts: Column) -> Column:
    """Whole minutes since the epoch (floor), for boundary counting."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_MINUTE)).cast("bigint")


def minutes_crossed(start: Column, end: Column) -> Column:
    """Minute boundaries crossed between two times (both truncated to the minute)."""
    return minute_index(end) - minute_index(start)


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def haversine_m(lng1: Column, lat1: Column, lng2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres between two [lng, lat] points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


# A token is a maximal run of Unicode letters or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def tokens(col: Column) -> Column:
    """Lower-cased tokens of a text column; an empty array for null text."""
    return F.coalesce(F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast(T.ArrayType(T.StringType())))
