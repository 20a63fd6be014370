"""The folder of tables that jobs write: facts, gold rollups, bronze and dead letters.

Layout under one root (a folder shared by the cluster):

* ``sensor_reading/reading_date=...``   appended readings
* ``alert/alert_date=...``              appended and resolved alerts
* ``sensor/``                           the sensor table with fresh ``updated_at``
* ``dead_letter/arrival_date=...``      messages that could not be decoded
* ``analytics_snapshot/snapshot_date=...`` hourly gold rollups (keyed upsert)
* ``city_daily_summary/summary_date=...`` daily gold rollups (keyed upsert)
* ``rollup_partial/day=...``            mergeable hourly figures, kept for ``refresh_partials``
* ``_stage/...``                        materialised intermediate results

Every write is idempotent: appends skip keys already present and upserts
replace rows by key, so re-running a batch changes nothing but timestamps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.operators.baseline import day_spans, within_days
from citygauge.operators.rollups import SNAPSHOT_COLUMNS, hourly_partials, snapshot_id
from citygauge.sources import schemas
from citygauge.sources.sinks import append_new, read_or_empty, table_exists, upsert_partitions

READING_COLUMNS = ["reading_id", "sensor_id", "reading_value", "reading_at", "raw_payload", "is_anomaly",
                   "reading_hour", "reading_date"]
ALERT_COLUMNS = ["alert_id", "sensor_id", "alert_type_id", "trigger_value", "threshold_value", "alert_raised_at",
                 "alert_resolved_at", "is_resolved", "notes", "alert_date"]
DEAD_LETTER_COLUMNS = ["message_id", "enqueued_at", "dequeue_count", "body", "reason", "arrival_date"]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once to a staging table and read it back, cutting its lineage.

        Later writes derived from it then never recompute the upstream plan,
        and a lost executor costs a re-read of staged files, not a re-run.
        """
        path = f"{self.path('_stage')}/{name}-{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def readings(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("sensor_reading"), _with_date(schemas.SENSOR_READING,
                                                                                  "reading_date"))

    def appended_readings(self) -> DataFrame | None:
        """Readings that earlier runs appended to this warehouse; None before the first."""
        return self.readings() if table_exists(self.spark, self.path("sensor_reading")) else None

    def stored_readings(self, base: DataFrame | None, allow_missing: bool = False) -> DataFrame | None:
        """Readings of the base table plus those appended to this warehouse, with reading_date.

        With ``allow_missing``, columns that only the base table has are null for appended readings.
        """
        appended = self.appended_readings()
        if base is not None:
            base = base.withColumn("reading_date", F.to_date("reading_at"))
        if base is None or appended is None:
            return base if appended is None else appended
        return base.unionByName(appended, allowMissingColumns=allow_missing)

    def append_readings(self, readings: DataFrame) -> None:
        rows = readings.withColumn("reading_date", F.to_date("reading_at")).select(*READING_COLUMNS)
        append_new(rows, self.path("sensor_reading"), ["reading_id"], ["reading_date"])

    def partials(self) -> DataFrame:
        """Mergeable figures per (city, type, hour) over all readings, as of the last ``refresh_partials``."""
        return self.spark.read.schema(schemas.ROLLUP_PARTIAL).parquet(self.path("rollup_partial"))

    def refresh_partials(self, base: DataFrame, sensors: DataFrame) -> DataFrame:
        """Bring the stored partial figures up to date and return those of the days that were computed anew.

        A day is out of date if it has gained or lost appended readings since its
        figures were stored, whichever job wrote them. Only such days are read;
        the first call reads all. Days are replaced whole, so a call that was cut
        off is made good by the next.
        """
        stored = self.stored_readings(base.withColumn("is_base", F.lit(True)), allow_missing=True)
        if table_exists(self.spark, self.path("rollup_partial")):
            counted = self.partials().groupBy("day").agg(F.sum("appended").alias("appended"))
            present = self.readings().groupBy(F.col("reading_date").alias("day")).agg(F.count("*").alias("present"))
            changed = counted.join(present, "day", "full").where(
                F.coalesce("present", F.lit(0)) != F.coalesce("appended", F.lit(0)))
            stored = within_days(stored, day_spans(changed, "day"))
        fresh = self.materialize(hourly_partials(stored.withColumn("appended", F.col("is_base").isNull()), sensors),
                                 "partials")
        (fresh.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(self.path("rollup_partial")))
        return fresh

    def append_alerts(self, alerts: DataFrame) -> None:
        rows = alerts.withColumn("alert_date", F.to_date("alert_raised_at")).select(*ALERT_COLUMNS)
        append_new(rows, self.path("alert"), ["alert_id"], ["alert_date"])

    def append_dead_letters(self, letters: DataFrame) -> None:
        rows = letters.withColumn("arrival_date", F.to_date("enqueued_at")).select(*DEAD_LETTER_COLUMNS)
        append_new(rows, self.path("dead_letter"), ["message_id"], ["arrival_date"])

    def load_alerts(self, base: DataFrame) -> DataFrame:
        """All alerts of this warehouse, after adding those of ``base`` that it lacks."""
        self.append_alerts(base)
        return read_or_empty(self.spark, self.path("alert"), _with_date(schemas.ALERT, "alert_date")).select(
            *schemas.ALERT.fieldNames())

    def sensors(self, base: DataFrame) -> DataFrame:
        """The sensor table with the stamps of earlier ingests, or ``base`` before the first."""
        path = self.path("sensor")
        return self.spark.read.schema(base.schema).parquet(path) if table_exists(self.spark, path) else base

    def write_alerts_resolved(self, base: DataFrame, new_state: DataFrame) -> DataFrame:
        """Write the alert table partitioned by raise date, rewriting only partitions whose alerts changed.

        ``base`` is the table before; the changed rows are upserted by alert_id
        into their partitions.
        """
        path = self.path("alert")
        old = base.select("alert_id", F.col("is_resolved").alias("__was"))
        changed = (new_state.join(old, "alert_id")
                   .where(F.col("is_resolved") != F.col("__was")).drop("__was")
                   .withColumn("alert_date", F.to_date("alert_raised_at")).select(*ALERT_COLUMNS))
        schema = _with_date(schemas.ALERT, "alert_date")
        return upsert_partitions(self.spark, changed, path, ["alert_id"], "alert_date", schema,
                                 f"{self.path('_stage')}/alerts-{uuid.uuid4().hex}")

    def write_sensors(self, sensors: DataFrame) -> DataFrame:
        """Replace the sensor table (staged first, as the new table may derive from the old one)."""
        staged = self.materialize(sensors, "sensor")
        staged.write.mode("overwrite").parquet(self.path("sensor"))
        return self.spark.read.parquet(self.path("sensor"))

    def upsert_snapshots(self, snapshots: DataFrame, computed_at) -> DataFrame:
        """Keyed upsert on (city, type, hour), rewriting only the touched snapshot dates."""
        from citygauge.functions.expr import as_timestamp
        source = snapshots.select(
            F.lit(None).cast("bigint").alias("snapshot_id"), *SNAPSHOT_COLUMNS,
            as_timestamp(computed_at).alias("computed_at"),
            F.to_date("snapshot_hour").alias("snapshot_date"))
        schema = _with_date(schemas.ANALYTICS_SNAPSHOT, "snapshot_date")
        return upsert_partitions(
            self.spark, source, self.path("analytics_snapshot"), ["city_id", "sensor_type_id", "snapshot_hour"],
            "snapshot_date", schema, f"{self.path('_stage')}/snapshot-{uuid.uuid4().hex}", id_col="snapshot_id",
            new_id=snapshot_id(F.col("city_id"), F.col("sensor_type_id"), F.col("snapshot_hour")))

    def snapshots(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("analytics_snapshot"),
                             _with_date(schemas.ANALYTICS_SNAPSHOT, "snapshot_date"))

    def upsert_daily(self, summaries: DataFrame) -> DataFrame:
        """Keyed upsert on (city, date, type), rewriting only the touched dates."""
        return upsert_partitions(
            self.spark, summaries, self.path("city_daily_summary"), ["city_id", "summary_date", "sensor_type_id"],
            "summary_date", schemas.CITY_DAILY_SUMMARY, f"{self.path('_stage')}/daily-{uuid.uuid4().hex}")


def _with_date(schema, name):
    from pyspark.sql import types as T
    return T.StructType(list(schema.fields) + [T.StructField(name, T.DateType(), True)])
