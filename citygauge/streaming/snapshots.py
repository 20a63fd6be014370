"""Hourly city-type snapshots maintained from the stream of readings.

Two queries read the stream. One lands the readings by date. The other is a
windowed aggregation: Spark keeps the figures of open hours as state and hands
them over once the watermark has passed an hour's end, and they are upserted into
the snapshot table.

Readings that come after their hour has closed are left out there, and so are
those dated in the future, which would close all hours before them. ``repair``
finds them: on their days the snapshots count fewer readings than have landed.
Only such days are read, and only hours that differ are written.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citygauge.functions.expr import as_timestamp
from citygauge.operators.baseline import day_spans, within_days
from citygauge.operators.rollups import figures, hourly_from_complete
from citygauge.sources.warehouse import Warehouse

KEYS = ["city_id", "sensor_type_id", "snapshot_hour"]
# ``repair`` takes more tasks for more readings, so what one task holds does not grow with the table.
READINGS_PER_TASK = 500_000


def _by_hour(readings: DataFrame, hour: Column) -> DataFrame:
    """One row of figures per city, type and ``hour``."""
    aggregates = figures({"flagged": "is_anomaly"}).items()
    return (readings.groupBy("city_id", "sensor_type_id", hour)
            .agg(*[figure.alias(name) for name, (figure, _) in aggregates]))


class HourlySnapshotStream:
    """``delay`` is how long after its end an hour stays open; readings from ``not_after`` on wait for ``repair``."""

    def __init__(self, warehouse: Warehouse, sensors: DataFrame, delay: str = "1 hour", not_after=None):
        self.wh = warehouse
        self.sensors = sensors.select("sensor_id", "city_id", "sensor_type_id")
        self.delay = delay
        self.not_after = not_after
        self.landed = warehouse.path("snapshot_input")

    def known(self, readings: DataFrame) -> DataFrame:
        """Readings of known sensors with their city and type."""
        return (readings.select("reading_id", "sensor_id", "reading_value", "reading_at", "is_anomaly")
                .join(self.sensors, "sensor_id").withColumn("reading_date", F.to_date("reading_at")))

    def hours(self, readings: DataFrame) -> DataFrame:
        """The streaming figures per city, type and hour."""
        timely = self.known(readings)
        if self.not_after is not None:
            timely = timely.where(F.col("reading_at") < as_timestamp(self.not_after))
        return (_by_hour(timely.withWatermark("reading_at", self.delay), F.window("reading_at", "1 hour").alias("hour"))
                .withColumn("snapshot_hour", F.col("hour.start")).drop("hour"))

    def upsert(self, complete: DataFrame) -> None:
        """Write the snapshots of complete hours, stamped with the end of their hour."""
        rows = self.wh.materialize(hourly_from_complete(complete), "closed-hours")
        if not rows.isEmpty():
            self.wh.upsert_snapshots(rows, F.col("snapshot_hour") + F.expr("INTERVAL 1 HOUR"))

    def repair(self, closed_by=None) -> None:
        """Write the hours whose snapshot lacks landed readings, up to ``closed_by`` or, at the end of input, all."""
        landed = self.wh.spark.read.parquet(self.landed)
        held = (self.wh.snapshots().groupBy(F.col("snapshot_date").alias("reading_date"))
                .agg(F.sum("reading_count").alias("held")))
        behind = (landed.groupBy("reading_date").count().join(held, "reading_date", "left")
                  .where(F.col("count") > F.coalesce("held", F.lit(0))))
        spans = day_spans(behind, "reading_date")
        if not spans:
            return
        due = within_days(landed, spans)
        tasks = max(self.wh.spark.sparkContext.defaultParallelism, math.ceil(due.count() / READINGS_PER_TASK))
        dealt = due.withColumn("snapshot_hour", F.date_trunc("hour", "reading_at")).repartition(tasks, *KEYS)
        complete = _by_hour(dealt, F.col("snapshot_hour"))
        if closed_by is not None:
            complete = complete.where(F.col("snapshot_hour") + F.expr("INTERVAL 1 HOUR") <= as_timestamp(closed_by))
        # Joined by the keys alone, the hours stay in the tasks that gathered them.
        written = self.wh.snapshots().select(*KEYS, F.col("reading_count").alias("written"))
        self.upsert(complete.join(written, KEYS, "left").where(~F.col("n").eqNullSafe(F.col("written"))))


def start_snapshot_stream(readings: DataFrame, job: HourlySnapshotStream, checkpoint: str,
                          available_now: bool = True) -> list[StreamingQuery]:
    """Start both queries, each with a checkpoint of its own below ``checkpoint``."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    landing = (job.known(readings).writeStream.partitionBy("reading_date").trigger(**trigger)
               .option("checkpointLocation", f"{checkpoint}/landing").start(job.landed))
    closing = (job.hours(readings).writeStream.outputMode("append").trigger(**trigger)
               .foreachBatch(lambda batch, _: job.upsert(batch))
               .option("checkpointLocation", f"{checkpoint}/hours").start())
    return [landing, closing]
