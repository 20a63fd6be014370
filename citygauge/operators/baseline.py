"""The trailing 24-hour baseline and the anomaly rule.

A reading's baseline is every reading of the same sensor with reading_at in
[reading_at - 24 h, reading_at): exactly 24 h earlier is in, the same instant
is out, earlier anomalies and repeats are in. The reading is anomalous when
the sample deviation (rounded half up to 4 places) is positive and the value
lies more than three of them from the mean (also rounded to 4 places).

A sliding range frame per sensor would put all of a sensor's readings in one
task and re-aggregate the frame for every row. Instead the window is split on
minute boundaries (24 h is a whole number of minutes):

* full minutes m-1439 .. m-1 come from a per-(sensor, minute) aggregate with
  running totals - one small row per minute, so even the busiest sensor's
  timeline fits a task;
* the partial minutes - readings of minute m before the reading, and readings
  of minute m-1440 at or after reading_at - 24 h - come from windows over
  (sensor, minute) partitions holding minute m and a copy of minute m-1440
  shifted by 24 h.

Counts, sums and sums of squares are exact whole numbers, so a constant history
gives a deviation of exactly 0. A sum of squares is held in two parts, as even a
hundred squares of the largest measure are too large for one decimal.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citygauge.functions.expr import MICROS_PER_DAY, MICROS_PER_MINUTE, as_timestamp, exact_mean
from citygauge.sources.schemas import MEASURE

MINUTES_PER_DAY = 1440
SIGMAS = 3

# Working types of the running totals: count, sum, and the sum of squares as q1 * UNIT + q0.
WHOLE = T.DecimalType(38, 0)
SUM_TYPE = T.DecimalType(30, 4)
PART_TYPES = {"n": T.LongType(), "s": SUM_TYPE, "q1": WHOLE, "q0": WHOLE}
UNIT = 10**18
# Days that a batch touches are read as this many spans at most.
MAX_SPANS = 50


def _split(number: Column) -> tuple[Column, Column]:
    """A whole decimal as quotient and rest by UNIT, both with its sign."""
    unit = F.lit(UNIT).cast(T.DecimalType(19, 0))
    return F.call_function("div", number, unit), (number % unit).cast(T.DecimalType(18, 0))


def _parts(value: Column) -> dict[str, Column]:
    """What one reading adds to each total; squares are taken of whole ten-thousandths."""
    whole = (value * F.lit(10_000)).cast(T.DecimalType(18, 0))
    q1, q0 = _split(whole * whole)
    return {"n": F.lit(1), "s": value, "q1": q1.cast(T.DecimalType(19, 0)), "q0": q0}


def _zero(col: Column, part: str) -> Column:
    return F.coalesce(col.cast(PART_TYPES[part]), F.lit(0).cast(PART_TYPES[part]))


def baseline_sums(rows: DataFrame, carry: list[str], key: str = "sensor_id", ts: str = "reading_at",
                  value: str = "reading_value", target: Column | None = None,
                  history: Column | None = None) -> DataFrame:
    """Baseline count, sum and sum of squares for the target rows of ``rows``.

    ``target`` marks the rows to score and ``history`` the rows that baselines
    may draw on (both default to all rows). Returns the target rows with the
    ``carry`` columns, ``key``, ``ts``, ``value`` and baseline_n, baseline_s,
    baseline_q1, baseline_q0.
    """
    target = F.lit(True) if target is None else target
    history = F.lit(True) if history is None else history
    micros = F.unix_micros(F.col(ts))
    base = rows.select(*carry, key, ts, value, micros.alias("__t"),
                       F.floor(micros / F.lit(MICROS_PER_MINUTE)).cast("bigint").alias("__m"),
                       target.alias("__target"), history.alias("__hist"))
    v = F.col(value)

    # Full minutes: running totals over one row per (sensor, minute).
    # Every minute with any row gets an entry (targets need one even when no
    # history row shares their minute); only history rows are counted.
    hist = F.col("__hist")
    per_minute = (base.groupBy(key, "__m")
                  .agg(*[F.sum(F.when(hist, part)).alias(c) for c, part in _parts(v).items()]))
    timeline = Window.partitionBy(key).orderBy("__m")
    upto_prev = timeline.rangeBetween(Window.unboundedPreceding, -1)
    upto_day_ago = timeline.rangeBetween(Window.unboundedPreceding, -MINUTES_PER_DAY)
    full = per_minute.select(
        key, "__m",
        *[(_zero(F.sum(c).over(upto_prev), c) - _zero(F.sum(c).over(upto_day_ago), c))
          .cast(PART_TYPES[c]).alias(f"full_{c}") for c in PART_TYPES])

    # Partial minutes: minute m itself plus minute m-1440 shifted forward by 24 h.
    own = base.select(key, "__m", "__t", v.alias("__v"), F.lit(True).alias("__own"), "__target", "__hist",
                      *carry, ts, value)
    shifted = base.where(F.col("__hist")).select(key, (F.col("__m") + MINUTES_PER_DAY).alias("__m"),
                          (F.col("__t") + MICROS_PER_DAY).alias("__t"), v.alias("__v"),
                          F.lit(False).alias("__own"), F.lit(False).alias("__target"), F.lit(True).alias("__hist"),
                          *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in carry + [ts, value]])
    minute = Window.partitionBy(key, "__m").orderBy("__t")
    before = minute.rangeBetween(Window.unboundedPreceding, -1)
    whole = minute.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = []
    for name, expr in _parts(F.col("__v")).items():
        own_expr = F.when(F.col("__own") & F.col("__hist"), expr)
        hist_expr = F.when(~F.col("__own"), expr)
        cols += [_zero(F.sum(own_expr).over(before), name).alias(f"own_{name}"),
                 (_zero(F.sum(hist_expr).over(whole), name) - _zero(F.sum(hist_expr).over(before), name))
                 .cast(PART_TYPES[name]).alias(f"hist_{name}")]
    partial = (own.unionByName(shifted).select("*", *cols)
               .where(F.col("__own") & F.col("__target")))

    joined = partial.join(full, [key, "__m"])
    return joined.select(*carry, key, ts, value, *[
        (F.col(f"full_{c}") + F.col(f"own_{c}") + F.col(f"hist_{c}")).cast(kind).alias(f"baseline_{c}")
        for c, kind in PART_TYPES.items()])


def with_baseline_figures(sums: DataFrame) -> DataFrame:
    """Turn the totals of ``baseline_sums`` into the rounded baseline_mean and baseline_std."""
    n, s, q1, q0 = (F.col(f"baseline_{c}") for c in PART_TYPES)
    return (sums.withColumn("baseline_mean", F.when(n > 0, exact_mean(s, n, 4)).cast(MEASURE))
            .withColumn("baseline_std", _sample_std(n, s, q1, q0))
            .drop("baseline_s", "baseline_q1", "baseline_q0"))


def baseline_stats(rows: DataFrame, carry: list[str], key: str = "sensor_id", ts: str = "reading_at",
                   value: str = "reading_value", target: Column | None = None,
                   history: Column | None = None) -> DataFrame:
    """Baseline count, rounded mean and rounded sample deviation for the target rows of ``rows``."""
    return with_baseline_figures(baseline_sums(rows, carry, key, ts, value, target, history))


def _sample_std(n: Column, s: Column, q1: Column, q0: Column) -> Column:
    """Sample deviation from count, sum and the two parts of the sum of squares, rounded half up to 4 places.

    All values are first moved by a whole number close to their mean, in exact
    arithmetic, so no digits cancel however large the values are.
    """
    total = (s * F.lit(10_000)).cast(WHOLE)
    near = F.round(total.cast("double") / n.cast("double")).cast(T.DecimalType(19, 0))
    moved = (total - (near * n.cast(T.DecimalType(19, 0))).cast(WHOLE)).cast(WHOLE)
    # The moved squares are q - near * (total + moved), part by part.
    t1, t0 = _split((total + moved).cast(WHOLE))
    u1, u0 = _split((near * t0).cast(WHOLE))
    high = (q1 - (near * t1.cast(T.DecimalType(19, 0))).cast(WHOLE) - u1.cast(WHOLE)).cast(WHOLE)
    low = (q0 - u0.cast(WHOLE)).cast(WHOLE)
    # Deviations this large leave the low part without weight.
    unit = F.lit(UNIT).cast(T.DecimalType(19, 0))
    small = F.least(F.greatest(high, -unit), unit).cast(T.DecimalType(19, 0))
    squares = F.when(small == high, ((small * unit).cast(WHOLE) + low).cast("double")).otherwise(
        high.cast("double") * float(UNIT))
    count = n.cast("double")
    variance = (squares - F.pow(moved.cast("double"), 2) / count) / (count - 1) / 1e8
    return F.when(n >= 2, capped_measure(F.round(F.sqrt(F.greatest(variance, F.lit(0.0))), 4)))


def capped_measure(figure: Column) -> Column:
    """A non-null figure of zero or more as a measure; the largest measure if it is greater still."""
    return F.coalesce(figure.try_cast(MEASURE), F.lit("9" * 14 + "." + "9" * 4).cast(MEASURE))


def anomaly_flag(value: Column, mean: Column, std: Column) -> Column:
    """std > 0 and |value - mean| > 3 * std, on the rounded figures; false without a baseline."""
    return F.coalesce((std > 0) & (F.abs(value - mean) > F.lit(SIGMAS) * std), F.lit(False))


def flag_anomalies(readings: DataFrame) -> DataFrame:
    """Score every stored reading against its sensor's trailing 24-hour baseline.

    The stored is_anomaly flag is ignored. Orphan readings and readings of
    inactive sensors are scored too.
    """
    stats = baseline_stats(readings.select("reading_id", "sensor_id", "reading_at", "reading_value"),
                           ["reading_id"])
    return stats.select("reading_id", "sensor_id", "reading_at", "reading_value", "baseline_mean", "baseline_std",
                        anomaly_flag(F.col("reading_value"), F.col("baseline_mean"), F.col("baseline_std"))
                        .alias("is_anomaly"))


def day_spans(rows: DataFrame, ts: str = "reading_at", before: int = 0) -> list[tuple[dt.date, dt.date]]:
    """The UTC days of ``rows`` and the ``before`` days ahead of each, as spans (first, last) in order.

    At most one number for each calendar day reaches the driver. The nearest
    spans are joined until no more than MAX_SPANS are left, so a filter on them
    stays short and a few odd dates do not widen it to all the days between.
    """
    days = sorted(r[0] for r in rows.select(F.to_date(ts)).distinct().collect() if r[0] is not None)
    spans: list[list[dt.date]] = []
    for day in days:
        first = day - dt.timedelta(days=min(before, (day - dt.date.min).days))
        if spans and first <= spans[-1][1] + dt.timedelta(days=1):
            spans[-1][1] = day
        else:
            spans.append([first, day])
    if len(spans) > MAX_SPANS:
        gaps = [b[0] - a[1] for a, b in zip(spans, spans[1:], strict=False)]
        widest = sorted(sorted(range(len(gaps)), key=gaps.__getitem__)[-(MAX_SPANS - 1):])
        starts, ends = [0, *(n + 1 for n in widest)], [*widest, len(spans) - 1]
        spans = [[spans[a][0], spans[b][1]] for a, b in zip(starts, ends, strict=True)]
    return [(first, last) for first, last in spans]


def within_days(stored: DataFrame, spans: list[tuple[dt.date, dt.date]], ts: str = "reading_at") -> DataFrame:
    """Rows of ``stored`` whose time lies in ``spans``, by a filter that the scan can use.

    A column reading_date is filtered too: it is the partition column of written readings.
    """
    def inside(column: Column, first, last) -> Column:
        return (column >= first) & (column < last)

    day = dt.timedelta(days=1)
    at = [inside(F.col(ts), as_timestamp(f"{a} 00:00:00"), as_timestamp(f"{b + day} 00:00:00")) for a, b in spans]
    found = stored.where(reduce(or_, at, F.lit(False)))
    if "reading_date" in stored.columns:
        found = found.where(reduce(or_, [F.col("reading_date").between(a, b) for a, b in spans], F.lit(False)))
    return found


def score_new_readings(new: DataFrame, stored: DataFrame | None, carry: list[str]) -> DataFrame:
    """Score ``new`` readings against stored readings plus the other new ones.

    ``new`` needs sensor_id, reading_at, reading_value and the ``carry``
    columns, and none of its rows may be stored yet. Only stored readings of the
    batch's sensors, from its days and the days before them, are read.
    """
    marked = new.select(*carry, "sensor_id", "reading_at", "reading_value", F.lit(True).alias("__new"))
    rows = marked
    if stored is not None:
        history = (within_days(stored, day_spans(new, before=1)).select("sensor_id", "reading_at", "reading_value")
                   .join(new.select("sensor_id").distinct(), "sensor_id", "left_semi"))
        rows = marked.unionByName(history.select(
            *[F.lit(None).cast(new.schema[c].dataType).alias(c) for c in carry],
            "sensor_id", "reading_at", "reading_value", F.lit(False).alias("__new")))
    stats = baseline_stats(rows, carry, target=F.col("__new"))
    return stats.withColumn("is_anomaly", anomaly_flag(F.col("reading_value"), F.col("baseline_mean"),
                                                       F.col("baseline_std")))
