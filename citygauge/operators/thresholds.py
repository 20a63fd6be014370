"""Alerts for readings above the critical level that the registry gives their sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygauge.functions.expr import norm_code, rounded_decimal
from citygauge.operators.ingest import alert_type_named
from citygauge.sources.schemas import MEASURE


def critical_levels(sensors: DataFrame, registry: DataFrame) -> DataFrame:
    """(sensor_id, threshold_value): the lowest critical level registered for a sensor's code, at 4 places.

    Levels that are missing, no number or too large for a measurement are passed over.
    """
    levels = (registry.groupBy(norm_code("sensor_code").alias("code"))
              .agg(F.min(rounded_decimal(F.col("thresholds.critical"), 4).try_cast(MEASURE)).alias("threshold_value"))
              .where(F.col("threshold_value").isNotNull()))
    return (sensors.select("sensor_id", norm_code("sensor_code").alias("code")).join(levels, "code")
            .select("sensor_id", "threshold_value"))


def threshold_alerts(readings: DataFrame, sensors: DataFrame, registry: DataFrame, alert_types: DataFrame) -> DataFrame:
    """One open alert for each reading above its sensor's critical level, whatever its anomaly flag.

    The alert's id is the complement of the reading's: negative, so it meets
    neither an exported alert nor one raised for an anomaly, and the same in every run.
    """
    # A single row at most, joined on a constant.
    kind = F.broadcast(alert_type_named(alert_types, "THRESHOLD_BREACH").withColumn("one", F.lit(1)))
    levels = critical_levels(sensors, registry).withColumn("one", F.lit(1)).join(kind, "one")
    above = readings.join(levels, "sensor_id").where(F.col("reading_value") > F.col("threshold_value"))
    return above.select(
        F.bitwise_not("reading_id").alias("alert_id"), "reading_id", "sensor_id", "alert_type_id",
        F.col("reading_value").alias("trigger_value"), "threshold_value", F.col("reading_at").alias("alert_raised_at"),
        F.lit(None).cast("timestamp").alias("alert_resolved_at"), F.lit(False).alias("is_resolved"),
        F.lit(None).cast("string").alias("notes"))
