"""Serving queries behind the dashboard endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citygauge.functions.expr import as_timestamp, exact_mean, norm_code, since
from citygauge.operators.dimension import sensor_city_type, sensor_dim
from citygauge.operators.rollups import hourly_rollup
from citygauge.plans.views import STATUS_COLUMNS
from citygauge.sources.sinks import JSON_OPTIONS

DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 1000
SMALL_PAGE_SIZE = 10


def _reading_matches(readings: DataFrame, sensors: DataFrame, types: DataFrame, cities: DataFrame,
                     city_id=None, type_code=None, from_ts=None, to_ts=None, anomalies_only=False) -> DataFrame:
    """Readings joined to the dimension, with only the given filters applied."""
    if from_ts is not None:
        readings = readings.where(F.col("reading_at") >= as_timestamp(from_ts))
    if to_ts is not None:
        readings = readings.where(F.col("reading_at") <= as_timestamp(to_ts))
    if anomalies_only:
        readings = readings.where(F.col("is_anomaly"))
    dim = sensor_city_type(sensors, types, cities)
    if city_id is not None:
        dim = dim.where(F.col("city_id") == F.lit(city_id))
    if type_code is not None:
        dim = dim.where(norm_code("type_code") == norm_code(F.lit(type_code)))
    return readings.join(dim, "sensor_id")


def page_bounds(page: int | None, page_size: int | None) -> tuple[int, int]:
    """Clamp paging: page below 1 becomes 1; size below 1 becomes 10, above 1,000 becomes 1,000."""
    page = 1 if page is None or page < 1 else page
    size = DEFAULT_PAGE_SIZE if page_size is None else page_size
    size = SMALL_PAGE_SIZE if size < 1 else min(size, MAX_PAGE_SIZE)
    return page, size


def search_readings(readings: DataFrame, sensors: DataFrame, types: DataFrame, cities: DataFrame,
                    city_id=None, type_code=None, from_ts=None, to_ts=None, anomalies_only: bool = False,
                    page: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of matching readings, newest first (ties by reading_id descending).

    The sort is a distributed top-k (each task keeps offset + size rows), so
    the cost grows with the page number, not the table. Payloads are large and take
    no part in the search, so they are read afterwards, by a filter on the ids and
    times of the page, which has MAX_PAGE_SIZE rows at most.
    """
    page, size = page_bounds(page, page_size)
    matches = _reading_matches(readings, sensors, types, cities, city_id, type_code, from_ts, to_ts, anomalies_only)
    newest_first = [F.col("reading_at").desc(), F.col("reading_id").desc()]
    found = (matches.select("reading_id", "reading_at").orderBy(*newest_first).offset((page - 1) * size).limit(size)
             .select("reading_id", F.unix_micros("reading_at").alias("at")).collect())
    times = [F.timestamp_micros(F.lit(edge([r["at"] for r in found], default=None)).cast("bigint")) for edge in (min, max)]
    of_page = F.col("reading_id").isin([r["reading_id"] for r in found]) & F.col("reading_at").between(*times)
    return (_reading_matches(readings.where(of_page), sensors, types, cities, city_id, type_code)
            .select("reading_id", "sensor_code", "city_name", F.col("type_code").alias("sensor_type"),
                    "unit", "reading_value", "reading_at", "is_anomaly", "raw_payload")
            .orderBy(*newest_first).limit(size))


def search_readings_total(readings: DataFrame, sensors: DataFrame, types: DataFrame, cities: DataFrame,
                          city_id=None, type_code=None, from_ts=None, to_ts=None,
                          anomalies_only: bool = False) -> DataFrame:
    """The number of readings matching the search filters, before paging."""
    matches = _reading_matches(readings, sensors, types, cities, city_id, type_code, from_ts, to_ts, anomalies_only)
    return matches.agg(F.count(F.lit(1)).alias("total_count"))


def filter_sensor_status(status: DataFrame, city_id=None, sensor_status: str | None = None) -> DataFrame:
    """Sensor status rows matching the given filters, sorted by city name (ignoring case) and code."""
    if city_id is not None:
        status = status.where(F.col("city_id") == F.lit(city_id))
    if sensor_status is not None:
        status = status.where(F.col("sensor_status") == F.lit(sensor_status))
    return (status.withColumn("latest_is_anomaly", F.coalesce(F.col("latest_is_anomaly"), F.lit(False)))
            .select(*STATUS_COLUMNS)
            .orderBy(F.lower("city_name"), "sensor_code", "sensor_id"))


# camelCase names of the status record fields.
STATUS_JSON_KEYS = {
    "sensor_id": "sensorId", "sensor_code": "sensorCode", "city_id": "cityId", "city_name": "cityName",
    "sensor_type": "sensorType", "unit": "unit", "latest_value": "latestValue",
    "last_reading_at": "lastReadingAt", "latest_is_anomaly": "latestIsAnomaly",
    "active_alerts": "activeAlerts", "sensor_status": "sensorStatus", "is_active": "isActive",
}


def status_records(status: DataFrame) -> DataFrame:
    """Sensor status as camelCase JSON records, null members omitted."""
    record = F.to_json(F.struct(*[F.col(c).alias(k) for c, k in STATUS_JSON_KEYS.items()]), JSON_OPTIONS)
    return status.select("sensor_id", record.alias("record"))


def hourly_rollup_for(readings: DataFrame, sensors: DataFrame, cutoff=None, city_id=None) -> DataFrame:
    """Hourly snapshot figures per (city, type, hour), optionally for one city and recent hours only."""
    if city_id is not None:
        sensors = sensors.where(F.col("city_id") == F.lit(city_id))
    return hourly_rollup(readings, sensors, start=cutoff)


def city_snapshot(readings: DataFrame, sensors: DataFrame, types: DataFrame, city_id, as_of,
                  hours: int = 24) -> DataFrame:
    """One city's hourly snapshots of the last ``hours`` with the change against the previous kept hour.

    Only the city's sensors and the readings of the covered hours are rolled
    up; the change is taken after the filter, so the oldest row has none.
    """
    cutoff = since(as_of, hours=hours)
    first_hour = F.date_trunc("hour", cutoff)
    snaps = (hourly_rollup_for(readings, sensors, first_hour, city_id)
             .where(F.col("snapshot_hour") >= cutoff)
             .join(F.broadcast(types.select("sensor_type_id", "type_code", "unit")), "sensor_type_id"))
    per_type = Window.partitionBy("sensor_type_id").orderBy("snapshot_hour")
    change = (F.col("avg_value") - F.lag("avg_value", 1).over(per_type)).cast(T.DecimalType(18, 4))
    return (snaps.select("snapshot_hour", "type_code", "unit", "avg_value", "min_value", "max_value",
                         "reading_count", "alert_count", change.alias("hoh_change"))
            .orderBy(F.col("snapshot_hour").desc(), "type_code"))


def _performance(readings: DataFrame, sensors: DataFrame, types: DataFrame, cities: DataFrame,
                 countries: DataFrame, bucket) -> DataFrame:
    per_bucket = (readings.groupBy("sensor_id", bucket.alias("reading_hour"))
                  .agg(F.sum("reading_value").alias("total"), F.count(F.lit(1)).alias("total_packets"),
                       F.max("reading_value").alias("peak_value"), F.count_if("is_anomaly").alias("anomalies")))
    dim = sensor_dim(sensors, types, cities, countries)
    return per_bucket.join(dim, "sensor_id").select(
        "sensor_id", "sensor_code", F.col("type_code").alias("metric_type"), "city_name", "country_name",
        "reading_hour",
        exact_mean(F.col("total"), F.col("total_packets"), 4).cast(T.DecimalType(18, 4)).alias("avg_value"),
        "peak_value", "total_packets", "anomalies", "unit")


def recent_cutoff(readings: DataFrame, sensors: DataFrame, hours: int):
    """The start of the ``hours``-th latest hour with readings of ``sensors``; None if there are no more than that.

    One pass over two columns; each task keeps only the hours that it has seen.
    """
    hour = F.date_trunc("hour", "reading_at").alias("hour")
    latest = (readings.join(sensors.select("sensor_id"), "sensor_id", "left_semi").select(hour).distinct()
              .orderBy(F.desc("hour")).limit(hours))
    found = latest.agg(F.count("*"), F.min(F.unix_micros("hour"))).first()
    return F.timestamp_micros(F.lit(found[1])) if found[0] == hours and hours > 0 else None


def sensor_performance(readings: DataFrame, sensors: DataFrame, types: DataFrame, cities: DataFrame,
                       countries: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` most recent sensor-hours with mean, peak, packet and anomaly counts.

    Only the recent tail of the readings is aggregated: an hour with readings has a
    group at least, so the latest ``limit`` hours hold the top ``limit`` groups.
    """
    cutoff = recent_cutoff(readings, sensor_dim(sensors, types, cities, countries), limit)
    recent = readings if cutoff is None else readings.where(F.col("reading_at") >= cutoff)
    perf = _performance(recent, sensors, types, cities, countries, F.date_trunc("hour", "reading_at"))
    return (perf.orderBy(F.col("reading_hour").desc(), "sensor_code", "sensor_id").limit(limit)
            .select("sensor_id", "sensor_code", "metric_type", "city_name", "country_name", "reading_hour",
                    "avg_value", "peak_value", "total_packets", "anomalies", "unit"))


def sensor_performance_hour_of_day(readings: DataFrame, sensors: DataFrame, types: DataFrame, cities: DataFrame,
                                   countries: DataFrame) -> DataFrame:
    """Each sensor profiled by stored hour of day (0-23) over all its readings."""
    perf = _performance(readings, sensors, types, cities, countries, F.col("reading_hour"))
    return perf.select("sensor_id", "reading_hour", "sensor_code", "metric_type", "city_name", "country_name",
                       "avg_value", "peak_value", "total_packets", "anomalies", "unit")
