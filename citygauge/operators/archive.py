"""Move old event documents into the readings, in steps that can stop at any point.

Events have no id and may repeat, so a move is planned before anything changes:
the expired events are written aside with the reading ids they will get, next to
what stays of the days they leave. The plan then takes effect in three steps, each
of which may run again: readings are appended by id, misfits go to a folder of the
plan, and the days are replaced in the event store. A log names the plans that are
complete and those that are done, so a run first finishes what an earlier one left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citygauge.functions.expr import norm_code, rounded_decimal, since
from citygauge.sources import schemas
from citygauge.sources.sinks import read_or_empty, table_exists
from citygauge.sources.warehouse import Warehouse

# Ids of archived readings: this bit and a running number. Stored ids lie below, those of ingested readings above.
ARCHIVE_BIT = 1 << 60
LOG = T.StructType([T.StructField("plan", T.StringType()), T.StructField("ids", T.LongType()),
                    T.StructField("done", T.BooleanType())])
EVENT_COLUMNS = schemas.SENSOR_EVENT.fieldNames()
DATED_EVENT = T.StructType([*schemas.SENSOR_EVENT.fields, T.StructField("event_date", T.DateType())])


def sensor_of_code(sensors: DataFrame) -> DataFrame:
    """Normalised code -> sensor_id: active sensors first, then the lowest id."""
    best = F.min(F.struct(~F.col("is_active"), F.col("sensor_id").alias("id"))).alias("best")
    return (sensors.groupBy(norm_code("sensor_code").alias("code")).agg(best)
            .select("code", F.col("best.id").alias("sensor_id")))


def as_readings(events: DataFrame, sensors: DataFrame) -> DataFrame:
    """``events`` with sensor_id and reading_value; either is null for an event that fits no reading."""
    coded = events.withColumn("code", norm_code("metadata.sensor_code"))
    return (coded.join(sensor_of_code(sensors), "code", "left").drop("code")
            .withColumn("reading_value", rounded_decimal(F.col("value"), 4).try_cast(schemas.MEASURE)))


class EventArchive:
    """The event store of one warehouse and the moves out of it."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.store = warehouse.path("sensor_event")

    def load(self, events: DataFrame) -> None:
        """Fill the event store, by date, unless it has been filled before."""
        if not table_exists(self.spark, f"{self.store}/_SUCCESS"):
            (events.withColumn("event_date", F.to_date("timestamp")).hint("rebalance", "event_date")
             .write.mode("overwrite").partitionBy("event_date").parquet(self.store))

    def events(self) -> DataFrame:
        """All events in the store. A day that has lost all of its events holds one row of nulls."""
        return self.spark.read.schema(DATED_EVENT).parquet(self.store).where(F.col("timestamp").isNotNull())

    def log(self) -> DataFrame:
        return read_or_empty(self.spark, self.wh.path("archive_log"), LOG)

    def note(self, plan: str, ids: int, done: bool) -> None:
        self.spark.createDataFrame([(plan, ids, done)], LOG).coalesce(1).write.mode("append").parquet(
            self.wh.path("archive_log"))

    def folder(self, plan: str, part: str) -> str:
        return self.wh.path(f"archive_plan/{plan}/{part}")

    def plan(self, sensors: DataFrame, as_of, seconds: int) -> None:
        """Write down which events leave, as which readings, and what stays of their days."""
        cutoff = since(as_of, seconds=seconds)
        old = self.events().where((F.col("event_date") <= F.to_date(cutoff)) & (F.col("timestamp") < cutoff))
        plan = uuid.uuid4().hex
        # The row number of a written table is fixed: which task wrote the row, and where it stood there.
        written = self.wh.materialize(as_readings(old, sensors).withColumn("row", F.monotonically_increasing_id()), "old")
        sizes = written.groupBy(F.shiftright("row", 33).alias("task")).count().orderBy("task").collect()
        if not sizes:
            return
        first = self.log().agg(F.coalesce(F.max("ids"), F.lit(0))).first()[0]
        starts, reached = [], first
        for task, count in sizes:
            starts.append((task, reached))
            reached += count
        starts = F.broadcast(self.spark.createDataFrame(starts, "task long, start long"))
        place = F.col("start") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
        (written.join(starts, F.shiftright("row", 33) == F.col("task"))
         .withColumn("reading_id", F.lit(ARCHIVE_BIT).bitwiseOR(place)).drop("row", "task", "start")
         .write.parquet(self.folder(plan, "leaving")))
        days = written.select("event_date").distinct()
        staying = self.events().where((F.col("event_date") == F.to_date(cutoff)) & (F.col("timestamp") >= cutoff))
        emptied = days.join(staying.select("event_date").distinct(), "event_date", "left_anti")
        (staying.unionByName(emptied, allowMissingColumns=True).write.parquet(self.folder(plan, "staying")))
        self.note(plan, reached, False)

    def finish(self) -> None:
        """Carry out the plans that are written but not done."""
        state = self.log().groupBy("plan").agg(F.max("ids").alias("ids"), F.max("done").alias("done"))
        for plan, ids, _ in state.where(~F.col("done")).orderBy("ids").collect():
            self.carry_out(plan)
            self.note(plan, ids, True)

    def carry_out(self, plan: str) -> None:
        leaving = self.spark.read.parquet(self.folder(plan, "leaving"))
        fits = F.col("sensor_id").isNotNull() & F.col("reading_value").isNotNull()
        self.wh.append_readings(leaving.where(fits).select(
            "reading_id", "sensor_id", "reading_value", F.col("timestamp").alias("reading_at"),
            F.to_json("raw").alias("raw_payload"), F.coalesce("is_anomaly", F.lit(False)).alias("is_anomaly"),
            F.hour("timestamp").alias("reading_hour")))
        leaving.where(~fits).select(*EVENT_COLUMNS).write.mode("overwrite").parquet(
            self.wh.path(f"sensor_event_set_aside/plan={plan}"))
        (self.spark.read.parquet(self.folder(plan, "staying")).hint("rebalance", "event_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date")
         .parquet(self.store))

    def set_aside(self) -> DataFrame:
        """Expired events that fit no reading, unchanged."""
        return read_or_empty(self.spark, self.wh.path("sensor_event_set_aside"), schemas.SENSOR_EVENT)

    def archived(self) -> DataFrame:
        """All readings made from events."""
        return self.wh.readings().where(F.col("reading_id").between(ARCHIVE_BIT, 2 * ARCHIVE_BIT - 1)).select(
            "reading_id", "sensor_id", "reading_value", "reading_at", "reading_hour", "is_anomaly", "raw_payload")
