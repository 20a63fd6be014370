"""Data-quality jobs over the relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citygauge.operators.quality import NOT_NULL, check_constraints as check
from citygauge.operators.quality import duplicate_readings as duplicates
from citygauge.operators.proximity import sensor_drift as drift
from citygauge.sources.tables import Tables


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return check({name: getattr(t, name) for name in NOT_NULL})


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Repeated ingests of one message in the reading table."""
    return duplicates(Tables(spark, root).sensor_reading)


def sensor_drift(spark: SparkSession, root: str, max_meters: float = 1000.0) -> DataFrame:
    """How far sensors move away from same-type sensors near them, to find those that need recalibration."""
    t = Tables(spark, root)
    return drift(t.sensor_reading, t.sensor, max_meters)
