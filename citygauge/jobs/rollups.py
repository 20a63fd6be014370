"""Rollup jobs: hourly snapshots, daily summaries, backfill and the reading grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.jobs import REPORT_AS_OF
from citygauge.operators import rollups
from citygauge.operators.rollups import SNAPSHOT_COLUMNS
from citygauge.session import run_folder
from citygauge.sources.sinks import merge_keyed
from citygauge.sources.tables import Tables
from citygauge.sources.warehouse import Warehouse

SNAPSHOT_KEYS = ["city_id", "sensor_type_id", "snapshot_hour"]


def refresh_hourly_snapshot(spark: SparkSession, root: str, hour=REPORT_AS_OF - dt.timedelta(hours=1),
                            city_id=None, sensor_type_id=None, as_of=REPORT_AS_OF,
                            warehouse: str | None = None) -> DataFrame:
    """Roll up one hour and upsert it into the snapshot table, stamping computed_at = as_of."""
    t = Tables(spark, root)
    snaps = rollups.refresh_hourly_snapshot(t.sensor_reading, t.sensor, hour, city_id, sensor_type_id)
    wh = Warehouse(spark, warehouse or run_folder(spark, "refresh_hourly_snapshot"))
    staged = wh.materialize(snaps, "hourly")
    wh.upsert_snapshots(staged, as_of)
    return staged


def backfill_snapshots(spark: SparkSession, root: str, as_of=REPORT_AS_OF, hours: int = 24,
                       warehouse: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    snaps = rollups.backfill_snapshots(t.sensor_reading, t.sensor, as_of, hours)
    wh = Warehouse(spark, warehouse or run_folder(spark, "backfill_snapshots"))
    staged = wh.materialize(snaps, "backfill")
    wh.upsert_snapshots(staged, as_of)
    return staged


def refresh_daily_summary(spark: SparkSession, root: str, as_of=REPORT_AS_OF, summary_date=None, city_id=None,
                          warehouse: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    rows = rollups.refresh_daily_summary(t.sensor_reading, t.sensor, as_of, summary_date, city_id)
    wh = Warehouse(spark, warehouse or run_folder(spark, "refresh_daily_summary"))
    staged = wh.materialize(rows, "daily")
    wh.upsert_daily(staged)
    return staged


def daily_summary_history(spark: SparkSession, root: str, as_of=REPORT_AS_OF,
                          warehouse: str | None = None) -> DataFrame:
    """Initial load of the daily summary table, written partitioned by date."""
    t = Tables(spark, root)
    rows = rollups.daily_summary_history(t.sensor_reading, t.sensor, as_of)
    wh = Warehouse(spark, warehouse or run_folder(spark, "daily_summary_history"))
    rows.write.mode("overwrite").partitionBy("summary_date").parquet(wh.path("city_daily_summary"))
    return spark.read.parquet(wh.path("city_daily_summary")).select(*rollups.DAILY_COLUMNS)


def sensor_time_grid(spark: SparkSession, root: str, start=REPORT_AS_OF - dt.timedelta(days=1), end=REPORT_AS_OF,
                     step: str = "15 minutes") -> DataFrame:
    return rollups.sensor_time_grid(Tables(spark, root).sensor, start, end, step)


def missing_readings(spark: SparkSession, root: str, start=REPORT_AS_OF - dt.timedelta(days=1), end=REPORT_AS_OF,
                     step: str = "15 minutes") -> DataFrame:
    t = Tables(spark, root)
    return rollups.missing_readings(t.sensor, t.sensor_reading, start, end, step)


def merge_snapshots(target: DataFrame, source: DataFrame, as_of) -> DataFrame:
    """Keyed merge of fresh snapshot figures into a snapshot table (update matches, insert the rest)."""
    from citygauge.functions.expr import as_timestamp
    fresh = source.select(*SNAPSHOT_COLUMNS, as_timestamp(as_of).alias("computed_at"),
                          F.lit(None).cast("bigint").alias("snapshot_id"))
    new_id = rollups.snapshot_id(F.col("city_id"), F.col("sensor_type_id"), F.col("snapshot_hour"))
    return merge_keyed(target, fresh.select(*target.columns), SNAPSHOT_KEYS, "snapshot_id", new_id)


def sensor_uptime(spark: SparkSession, root: str, start=REPORT_AS_OF - dt.timedelta(days=7), end=REPORT_AS_OF,
                  step: str = "15 minutes") -> DataFrame:
    """Daily share of expected reading slots in which each active sensor reported."""
    t = Tables(spark, root)
    return rollups.sensor_uptime(t.sensor, t.sensor_reading, start, end, step)
