"""Gold rollups: hourly city-type snapshots and daily city summaries, plus the reading grid.

Readings are reduced per (sensor, bucket) before the join to the sensor table,
then per (city, type, bucket); partial aggregation makes both steps map-side
combines, so a sensor that carries a large share of the readings costs one row
per bucket in the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citygauge.functions.expr import MICROS_PER_HOUR, as_timestamp, exact_mean
from citygauge.sources.schemas import MEASURE

SNAPSHOT_COLUMNS = ["city_id", "sensor_type_id", "snapshot_hour", "avg_value", "min_value", "max_value",
                    "reading_count", "alert_count"]
DAILY_COLUMNS = ["city_id", "summary_date", "sensor_type_id", "avg_value", "min_value", "max_value",
                 "total_readings", "total_anomalies", "health_score", "computed_at"]


def figures(flags: dict[str, str]) -> dict[str, tuple]:
    """Figures that merge: name -> (aggregate over readings, aggregate that merges partial ones)."""
    return {"total": (F.sum("reading_value"), F.sum), "n": (F.count(F.lit(1)), F.sum),
            "min_value": (F.min("reading_value"), F.min), "max_value": (F.max("reading_value"), F.max),
            **{name: (F.count_if(column), F.sum) for name, column in flags.items()}}


def merge_figures(partials: DataFrame, keys: list[str], flags: tuple[str, ...] = ("flagged",)) -> DataFrame:
    """Partial figures added up by ``keys``, with the mean avg_value rounded half up to 4 places."""
    merged = partials.groupBy(*keys).agg(*[merge(name).alias(name)
                                           for name, (_, merge) in figures(dict.fromkeys(flags, "")).items()])
    return _with_mean(merged)


def _with_mean(merged: DataFrame) -> DataFrame:
    return merged.withColumn("avg_value", exact_mean(F.col("total"), F.col("n"), 4).cast(MEASURE))


def _rollup(readings: DataFrame, sensors: DataFrame, bucket: Column, bucket_name: str,
            flags: dict[str, str] | None = None) -> DataFrame:
    """Figures per (city, type, bucket); ``flags`` names boolean columns to count."""
    flags = flags or {"flagged": "is_anomaly"}
    per_sensor = (readings.groupBy("sensor_id", bucket.alias(bucket_name))
                  .agg(*[figure.alias(name) for name, (figure, _) in figures(flags).items()]))
    keyed = per_sensor.join(sensors.select("sensor_id", "city_id", "sensor_type_id"), "sensor_id")
    return merge_figures(keyed, ["city_id", "sensor_type_id", bucket_name], tuple(flags))


def hourly_partials(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Figures per (city, type, hour) that can be merged into any longer period.

    ``readings`` has a boolean column ``appended``; how many have it set is counted too.
    """
    rolled = _rollup(readings, sensors, F.date_trunc("hour", "reading_at"), "snapshot_hour",
                     {"flagged": "is_anomaly", "appended": "appended"})
    return rolled.select("city_id", "sensor_type_id", "snapshot_hour", F.to_date("snapshot_hour").alias("day"),
                         F.col("total").cast(T.DecimalType(38, 4)).alias("total"), "n", "min_value", "max_value",
                         "flagged", "appended")


def _time_filter(readings: DataFrame, start=None, end=None) -> DataFrame:
    if start is not None:
        readings = readings.where(F.col("reading_at") >= as_timestamp(start))
    if end is not None:
        readings = readings.where(F.col("reading_at") < as_timestamp(end))
    return readings


def _sensor_filter(sensors: DataFrame, city_id=None, sensor_type_id=None) -> DataFrame:
    if city_id is not None:
        sensors = sensors.where(F.col("city_id") == F.lit(city_id))
    if sensor_type_id is not None:
        sensors = sensors.where(F.col("sensor_type_id") == F.lit(sensor_type_id))
    return sensors


def hourly_rollup(readings: DataFrame, sensors: DataFrame, start=None, end=None, city_id=None,
                  sensor_type_id=None) -> DataFrame:
    """Snapshot figures per (city, type, hour) over readings in [start, end); inactive sensors count.

    alert_count counts readings flagged anomalous, not alerts.
    """
    return _snapshot_rows(_rollup(_time_filter(readings, start, end), _sensor_filter(sensors, city_id, sensor_type_id),
                                  F.date_trunc("hour", "reading_at"), "snapshot_hour"))


def hourly_from_partials(partials: DataFrame) -> DataFrame:
    """Snapshot figures from those of ``hourly_partials``."""
    return _snapshot_rows(merge_figures(partials, ["city_id", "sensor_type_id", "snapshot_hour"]))


def hourly_from_complete(complete: DataFrame) -> DataFrame:
    """Snapshot figures from ``figures`` that have one row per (city, type, hour), without grouping again."""
    return _snapshot_rows(_with_mean(complete))


def _snapshot_rows(rolled: DataFrame) -> DataFrame:
    return rolled.select("city_id", "sensor_type_id", "snapshot_hour", "avg_value", "min_value", "max_value",
                         F.col("n").cast("bigint").alias("reading_count"),
                         F.col("flagged").cast("bigint").alias("alert_count"))


def truncate_hour(hour) -> dt.datetime:
    if isinstance(hour, str):
        hour = dt.datetime.fromisoformat(hour.replace("Z", "+00:00"))
    if hour.tzinfo is None:
        hour = hour.replace(tzinfo=dt.timezone.utc)
    return hour.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0)


def refresh_hourly_snapshot(readings: DataFrame, sensors: DataFrame, hour, city_id=None,
                            sensor_type_id=None) -> DataFrame:
    """Snapshot rows for one hour [hour, hour + 1 h); an empty hour gives no row."""
    start = truncate_hour(hour)
    return hourly_rollup(readings, sensors, start, start + dt.timedelta(hours=1), city_id, sensor_type_id)


def snapshot_id(city_id: Column, sensor_type_id: Column, hour: Column) -> Column:
    """Deterministic snapshot id packed from the natural key.

    Layout: city_id (up to 2^31) in the high bits, then the type id (8 bits),
    then hours since the epoch (24 bits, until the year 3883).
    """
    hours = F.floor(F.unix_micros(hour) / F.lit(MICROS_PER_HOUR)).cast("bigint")
    return (F.shiftleft(city_id.cast("bigint"), 32) + F.shiftleft(sensor_type_id.cast("bigint"), 24)
            + hours).cast("bigint")


def with_snapshot_meta(snaps: DataFrame, computed_at) -> DataFrame:
    """Add snapshot_id and computed_at, in the stored column order."""
    return snaps.select(
        snapshot_id(F.col("city_id"), F.col("sensor_type_id"), F.col("snapshot_hour")).alias("snapshot_id"),
        *SNAPSHOT_COLUMNS, as_timestamp(computed_at).alias("computed_at"))


def daily_rollup(readings: DataFrame, sensors: DataFrame, computed_at, start=None, end=None,
                 city_id=None) -> DataFrame:
    """Daily summary rows per (city, UTC date, type) over readings in [start, end)."""
    return _daily_rows(_rollup(_time_filter(readings, start, end), _sensor_filter(sensors, city_id),
                               F.to_date("reading_at"), "summary_date"), computed_at)


def daily_from_partials(partials: DataFrame, computed_at) -> DataFrame:
    """Daily summary rows from the figures of ``hourly_partials``."""
    keys = ["city_id", "summary_date", "sensor_type_id"]
    return _daily_rows(merge_figures(partials.withColumnRenamed("day", "summary_date"), keys), computed_at)


def _daily_rows(rolled: DataFrame, computed_at) -> DataFrame:
    return rolled.select(
        "city_id", "summary_date", "sensor_type_id", "avg_value", "min_value", "max_value",
        F.col("n").cast("bigint").alias("total_readings"), F.col("flagged").cast("bigint").alias("total_anomalies"),
        F.lit(None).cast(T.ShortType()).alias("health_score"), as_timestamp(computed_at).alias("computed_at"))


def refresh_daily_summary(readings: DataFrame, sensors: DataFrame, as_of, summary_date=None,
                          city_id=None) -> DataFrame:
    """Daily summary of one UTC date (default: the day before as_of); health_score stays null."""
    if summary_date is None:
        as_of_dt = truncate_hour(as_of)
        summary_date = as_of_dt.date() - dt.timedelta(days=1)
    if isinstance(summary_date, str):
        summary_date = dt.date.fromisoformat(summary_date)
    start = dt.datetime.combine(summary_date, dt.time(), tzinfo=dt.timezone.utc)
    return daily_rollup(readings, sensors, as_of, start, start + dt.timedelta(days=1), city_id)


def daily_summary_history(readings: DataFrame, sensors: DataFrame, as_of) -> DataFrame:
    """Daily summaries for every date with readings: the initial load of the summary table."""
    return daily_rollup(readings, sensors, as_of)


def backfill_snapshots(readings: DataFrame, sensors: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Snapshots of the last ``hours`` hours (ending with as_of's hour) for pairs with an active sensor."""
    last = truncate_hour(as_of)
    first = last - dt.timedelta(hours=hours - 1)
    pairs = sensors.where(F.col("is_active")).select("city_id", "sensor_type_id").distinct()
    rolled = hourly_rollup(readings, sensors, first, last + dt.timedelta(hours=1))
    return rolled.join(pairs, ["city_id", "sensor_type_id"], "left_semi")


def _interval(step: str) -> Column:
    return F.expr(f"INTERVAL {step}")


def _step_micros(step: str) -> Column:
    epoch = F.lit(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
    return F.unix_micros(epoch + _interval(step))


def _last_tick(start_c: Column, end_c: Column, step: str) -> Column:
    """The first tick start + k*step at or after end."""
    step_us = _step_micros(step)
    n_steps = F.ceil((F.unix_micros(end_c) - F.unix_micros(start_c)) / step_us).cast("bigint")
    return F.timestamp_micros(F.unix_micros(start_c) + n_steps * step_us)


def sensor_time_grid(sensors: DataFrame, start, end, step: str = "15 minutes") -> DataFrame:
    """Expected reading times per active sensor: start, start + step, ... up to the first tick at or after end.

    Each sensor row generates its own ticks, so the grid is built where the
    sensor rows are, without a join.
    """
    start_c, end_c = as_timestamp(start), as_timestamp(end)
    ticks = F.sequence(start_c, _last_tick(start_c, end_c, step), _interval(step))
    return sensors.where(F.col("is_active")).select("sensor_id", F.explode(ticks).alias("tick_at"))


def missing_readings(sensors: DataFrame, readings: DataFrame, start, end, step: str = "15 minutes") -> DataFrame:
    """Per active sensor, the slots [tick, tick + step) of the grid in which it sent no reading.

    Readings are reduced to distinct (sensor, slot) presences, then the grid is
    anti-joined against them on that fine-grained key.
    """
    grid = sensor_time_grid(sensors, start, end, step)
    start_c, end_c = as_timestamp(start), as_timestamp(end)
    step_us = _step_micros(step)
    slots_end = _last_tick(start_c, end_c, step) + _interval(step)
    offset = F.unix_micros(F.col("reading_at")) - F.unix_micros(start_c)
    slot = F.timestamp_micros(F.unix_micros(start_c) + F.floor(offset / step_us).cast("bigint") * step_us)
    present = (readings.where((F.col("reading_at") >= start_c) & (F.col("reading_at") < slots_end))
               .select("sensor_id", slot.alias("tick_at")).distinct())
    return (grid.join(present, ["sensor_id", "tick_at"], "left_anti")
            .select("sensor_id", F.col("tick_at").alias("slot_start")))


def sensor_uptime(sensors: DataFrame, readings: DataFrame, start, end, step: str = "15 minutes") -> DataFrame:
    """Per active sensor and UTC date of the slot: expected slots, slots with a reading, uptime percent.

    Built from the same grid and presence as missing_readings, without the tick
    that closes the grid, as no slot of the period starts there; uptime_pct is
    100 * observed / expected rounded half up to 2 places.
    """
    grid = sensor_time_grid(sensors, start, end, step).where(F.col("tick_at") < as_timestamp(end))
    # The missing slots look as small as the sensor table they are generated from; they must not be broadcast.
    missing = missing_readings(sensors, readings, start, end, step).withColumn("__missing", F.lit(1)).hint("merge")
    marked = grid.join(missing.withColumnRenamed("slot_start", "tick_at"), ["sensor_id", "tick_at"], "left")
    daily = (marked.groupBy("sensor_id", F.to_date("tick_at").alias("slot_date"))
             .agg(F.count(F.lit(1)).alias("expected_slots"), F.count("__missing").alias("missing_slots"))
             .withColumn("observed_slots", (F.col("expected_slots") - F.col("missing_slots")).cast("bigint")))
    return daily.select("sensor_id", "slot_date", "expected_slots", "observed_slots",
                        F.round(F.try_divide(F.col("observed_slots").cast(T.DecimalType(20, 0)) * 100,
                                             F.col("expected_slots").cast(T.DecimalType(20, 0))), 2)
                        .cast(T.DecimalType(5, 2)).alias("uptime_pct"))
