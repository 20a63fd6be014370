"""Operational views: sensor status, hourly trend, city health and alert response."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citygauge.functions.expr import exact_mean, minutes_crossed, since
from citygauge.operators.dimension import sensor_city_type
from citygauge.operators.windows import dense_rank_small_domain, running_count
from citygauge.plans.reports import latest_readings

STATUS_COLUMNS = ["sensor_id", "sensor_code", "city_id", "city_name", "sensor_type", "unit", "latest_value",
                  "last_reading_at", "latest_is_anomaly", "active_alerts", "sensor_status", "is_active"]


def sensor_status(sensors: DataFrame, types: DataFrame, cities: DataFrame, readings: DataFrame,
                  alerts: DataFrame, as_of, stale_minutes: int = 15) -> DataFrame:
    """Every sensor (inactive ones too) with its latest reading, open alert count and status.

    First match wins: OFFLINE (never reported), STALE (latest reading strictly
    older than ``stale_minutes``), ANOMALY, ALERT, HEALTHY.
    """
    dim = sensor_city_type(sensors, types, cities)
    latest = latest_readings(readings).select(
        "sensor_id", F.col("reading_value").alias("latest_value"), F.col("reading_at").alias("last_reading_at"),
        F.col("is_anomaly").alias("latest_is_anomaly"))
    open_alerts = (alerts.where(~F.col("is_resolved")).groupBy("sensor_id")
                   .agg(F.count(F.lit(1)).alias("open_n")))
    joined = dim.join(latest, "sensor_id", "left").join(open_alerts, "sensor_id", "left")
    active_alerts = F.coalesce(F.col("open_n"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("last_reading_at").isNull(), "OFFLINE")
              .when(F.col("last_reading_at") < since(as_of, seconds=stale_minutes * 60), "STALE")
              .when(F.col("latest_is_anomaly"), "ANOMALY")
              .when(active_alerts > 0, "ALERT")
              .otherwise("HEALTHY"))
    return joined.select(
        "sensor_id", "sensor_code", "city_id", "city_name", F.col("type_code").alias("sensor_type"), "unit",
        "latest_value", "last_reading_at", "latest_is_anomaly", active_alerts.alias("active_alerts"),
        status.alias("sensor_status"), "is_active")


def hourly_trend(readings: DataFrame, sensors: DataFrame, types: DataFrame, cities: DataFrame) -> DataFrame:
    """Hourly series per (city, type) with rolling means, deltas and the daily percentile rank.

    Rolling frames count rows, not hours, so gaps stretch them. Readings are
    reduced to (sensor, hour) before the join; each series then has at most one
    row per hour, whatever the data volume.
    """
    dim = sensor_city_type(sensors, types, cities)
    per_sensor = (readings.groupBy("sensor_id", F.date_trunc("hour", "reading_at").alias("hour_bucket"))
                  .agg(F.sum("reading_value").alias("total"), F.count(F.lit(1)).alias("n"),
                       F.min("reading_value").alias("lo"), F.max("reading_value").alias("hi"),
                       F.count_if("is_anomaly").alias("anomalies")))
    hourly = (per_sensor.join(dim, "sensor_id")
              .groupBy("city_id", "city_name", "sensor_type_id", "type_code", "unit", "hour_bucket")
              .agg(F.sum("total").alias("total"), F.sum("n").alias("reading_count"),
                   F.min("lo").alias("hourly_min"), F.max("hi").alias("hourly_max"),
                   F.sum("anomalies").alias("anomaly_count"))
              .withColumn("hourly_avg", exact_mean(F.col("total"), F.col("reading_count"), 6)))
    series = Window.partitionBy("city_id", "sensor_type_id").orderBy("hour_bucket")
    avg = F.col("hourly_avg")
    # Rolling means from a running total minus the running total ``rows`` back:
    # one pass per series instead of re-summing every frame.
    running = F.sum(avg).over(series.rowsBetween(Window.unboundedPreceding, 0)).cast(T.DecimalType(30, 6))
    position = F.row_number().over(series)

    def rolling(rows: int):
        total = F.col("__run") - F.coalesce(F.lag("__run", rows).over(series), F.lit(0).cast(T.DecimalType(30, 6)))
        return exact_mean(total, F.least(F.col("__pos"), F.lit(rows)), 6)

    day = Window.partitionBy("city_id", "sensor_type_id", F.to_date("hour_bucket")).orderBy("hourly_avg")
    hourly = hourly.withColumn("__run", running).withColumn("__pos", position)
    return hourly.select(
        "city_id", "city_name", "sensor_type_id", "type_code", "unit", "hour_bucket", "hourly_avg",
        "hourly_min", "hourly_max", F.col("reading_count").cast("bigint").alias("reading_count"),
        F.col("anomaly_count").cast("bigint").alias("anomaly_count"),
        rolling(24).alias("rolling_24_avg"), rolling(168).alias("rolling_168_avg"),
        (avg - F.lag(avg, 1).over(series)).cast(T.DecimalType(38, 6)).alias("hoh_delta"),
        (avg - F.lag(avg, 24).over(series)).cast(T.DecimalType(38, 6)).alias("dod_delta"),
        F.percent_rank().over(day).alias("daily_percentile_rank"))


SCORED_TYPES = {"AIR_QUALITY": "air_quality", "TRAFFIC": "traffic", "NOISE": "noise"}


def city_health_scorecard(countries: DataFrame, cities: DataFrame, sensors: DataFrame, types: DataFrame,
                          readings: DataFrame, alerts: DataFrame, as_of) -> DataFrame:
    """Per city, the last 24 hours of air, traffic and noise readings and alerts, scored and ranked.

    health_score = max(0, 100 - 5*air - 3*traffic - 2*noise anomalies - 10*open alerts),
    missing figures counting as 0, so a city without data scores 100.
    """
    cutoff = since(as_of, hours=24)
    sensor_keys = (sensors.select("sensor_id", "city_id", "sensor_type_id")
                   .join(F.broadcast(types.select("sensor_type_id", "type_code")), "sensor_type_id"))
    per_sensor = (readings.where(F.col("reading_at") >= cutoff).groupBy("sensor_id")
                  .agg(F.sum("reading_value").alias("total"), F.count(F.lit(1)).alias("n"),
                       F.count_if("is_anomaly").alias("anomalies")))
    aggs = []
    for code, prefix in SCORED_TYPES.items():
        is_type = F.col("type_code") == code
        aggs += [F.sum(F.when(is_type, F.col("total"))).alias(f"{prefix}_total"),
                 F.sum(F.when(is_type, F.col("n"))).alias(f"{prefix}_n"),
                 F.sum(F.when(is_type, F.col("anomalies"))).alias(f"{prefix}_anomalies")]
    per_city = per_sensor.join(sensor_keys, "sensor_id").groupBy("city_id").agg(*aggs)
    alert_city = (alerts.where(F.col("alert_raised_at") >= cutoff)
                  .join(sensors.select("sensor_id", "city_id"), "sensor_id")
                  .groupBy("city_id")
                  .agg(F.count(F.lit(1)).alias("total_alerts_24h"),
                       F.count_if(~F.col("is_resolved")).alias("open_alerts")))
    base = (cities.select("city_id", "city_name", "country_id")
            .join(F.broadcast(countries.select("country_id", "country_name")), "country_id")
            .join(per_city, "city_id", "left").join(alert_city, "city_id", "left"))
    zero = F.lit(0)
    open_alerts = F.coalesce(F.col("open_alerts"), zero).cast("bigint")
    score = F.greatest(zero, F.lit(100)
                       - 5 * F.coalesce(F.col("air_quality_anomalies"), zero)
                       - 3 * F.coalesce(F.col("traffic_anomalies"), zero)
                       - 2 * F.coalesce(F.col("noise_anomalies"), zero)
                       - 10 * open_alerts).cast("int")
    cols = ["city_id", "city_name", "country_name"]
    for prefix in SCORED_TYPES.values():
        cols += [exact_mean(F.col(f"{prefix}_total"), F.col(f"{prefix}_n"), 6).alias(f"{prefix}_avg"),
                 F.col(f"{prefix}_anomalies").cast("bigint").alias(f"{prefix}_anomalies")]
    scored = base.select(*cols, F.coalesce(F.col("total_alerts_24h"), zero).cast("bigint").alias("total_alerts_24h"),
                         open_alerts.alias("open_alerts"), score.alias("health_score"))
    # health_score is an integer in [0, 100], so at most 101 distinct values are ranked.
    ranked = dense_rank_small_domain(scored, "health_score", "health_rank")
    return ranked.select(*scored.columns, "health_rank")


def alert_response(alerts: DataFrame, sensors: DataFrame, cities: DataFrame, alert_types: DataFrame) -> DataFrame:
    """Per alert: minutes to resolve, SLA class, running count per sensor, mean minutes per alert type."""
    joined = (alerts
              .join(sensors.select("sensor_id", "sensor_code", "city_id"), "sensor_id")
              .join(cities.select("city_id", "city_name"), "city_id")
              .join(F.broadcast(alert_types.select("alert_type_id", F.col("type_name").alias("alert_type"),
                                                   "severity")), "alert_type_id"))
    minutes = minutes_crossed(F.col("alert_raised_at"), F.col("alert_resolved_at"))
    with_minutes = joined.withColumn("__minutes", minutes)
    by_type = (with_minutes.groupBy("alert_type_id")
               .agg(F.avg("__minutes").alias("avg_resolution_minutes_by_type")))
    resolution = F.when(F.col("is_resolved"), F.col("__minutes"))
    sla = (F.when(~F.col("is_resolved"), "OPEN")
           .when(resolution <= 30, "SLA_MET")
           .when(resolution <= 120, "SLA_BREACHED_MINOR")
           .otherwise("SLA_BREACHED_MAJOR"))
    counted = running_count(with_minutes, "sensor_id", "alert_raised_at", "alert_id", "cumulative_alert_count")
    # One row per alert type: the aggregate is bounded by the alert_type lookup table.
    return (counted.join(F.broadcast(by_type), "alert_type_id")
            .select("alert_id", "sensor_code", "city_name", "alert_type", "severity", "trigger_value",
                    "threshold_value", "alert_raised_at", "alert_resolved_at", "is_resolved",
                    resolution.cast("bigint").alias("resolution_minutes"), sla.alias("sla_status"),
                    "cumulative_alert_count", "avg_resolution_minutes_by_type"))
