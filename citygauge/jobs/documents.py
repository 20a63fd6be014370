"""Document-store jobs: event statistics, registry lookups, retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.jobs import REPORT_AS_OF
from citygauge.operators import archive, measures
from citygauge.operators import documents as docs
from citygauge.operators import registry
from citygauge.session import run_folder
from citygauge.sources.tables import Tables, registry_columns
from citygauge.sources.warehouse import Warehouse


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return registry_columns(Tables(spark, root).sensor_registry)


def hourly_event_stats(spark: SparkSession, root: str, as_of=REPORT_AS_OF, hours: int = 24) -> DataFrame:
    return docs.hourly_event_stats(Tables(spark, root).sensor_event, as_of, hours)


def event_facets(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days: int = 7) -> DataFrame:
    return docs.event_facets(Tables(spark, root).sensor_event, as_of, days)


def events_by_city(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days: int = 7) -> DataFrame:
    return docs.events_by_city(Tables(spark, root).sensor_event, as_of, days)


def events_by_type(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days: int = 7) -> DataFrame:
    return docs.events_by_type(Tables(spark, root).sensor_event, as_of, days)


def value_histogram(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days: int = 7) -> DataFrame:
    return docs.value_histogram(Tables(spark, root).sensor_event, as_of, days)


def event_summary(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days: int = 7) -> DataFrame:
    return docs.event_summary(Tables(spark, root).sensor_event, as_of, days)


def enrich_anomalies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return docs.enrich_anomalies(t.sensor_event, t.sensor_registry)


def sensors_near(spark: SparkSession, root: str, lng: float | None = None, lat: float | None = None,
                 max_meters: float = 10_000, city_id: int = 1) -> DataFrame:
    """Sensors near (lng, lat); without a point, near the registered centre of ``city_id``."""
    t = Tables(spark, root)
    if lng is None or lat is None:
        centre = (t.city.where(F.col("city_id") == city_id)
                  .select(F.col("longitude").cast("double"), F.col("latitude").cast("double")).first())
        lng, lat = centre[0], centre[1]
    return docs.sensors_near(t.sensor_registry, lng, lat, max_meters)


def search_sensors(spark: SparkSession, root: str, query: str = "ring road traffic") -> DataFrame:
    return docs.search_sensors(Tables(spark, root).sensor_registry, query)


def active_sensors(spark: SparkSession, root: str) -> DataFrame:
    return docs.active_sensors(Tables(spark, root).sensor_registry)


def find_events(spark: SparkSession, root: str, sensor_type: str = "AIR_QUALITY", max_value: float = 100,
                since_ts=REPORT_AS_OF - dt.timedelta(days=7)) -> DataFrame:
    return docs.find_events(Tables(spark, root).sensor_event, since_ts, sensor_type, max_value)


def expire_events(spark: SparkSession, root: str, as_of=REPORT_AS_OF, seconds: int = 2_592_000,
                  out: str | None = None) -> DataFrame:
    """Apply retention: rewrite the event store without expired rows and write expired rows aside.

    The rewritten store is partitioned by event date; the kept documents are returned.
    """
    events = Tables(spark, root).sensor_event
    kept, expired = docs.split_expired(events, as_of, seconds)
    out = out or run_folder(spark, "expire_events")
    (kept.withColumn("event_date", F.to_date("timestamp")).write.mode("overwrite")
     .partitionBy("event_date").parquet(f"{out}/sensor_event"))
    expired.write.mode("overwrite").parquet(f"{out}/sensor_event_expired")
    return spark.read.parquet(f"{out}/sensor_event").drop("event_date")


def reconcile_registry(spark: SparkSession, root: str) -> DataFrame:
    """Codes on which the relational sensors and the registry documents disagree."""
    t = Tables(spark, root)
    return registry.reconcile_registry(t.sensor, t.sensor_type, t.city, t.sensor_registry)


def neighbouring_sensors(spark: SparkSession, root: str, max_meters: float = 1000.0) -> DataFrame:
    """Pairs of active registered sensors within a distance of each other."""
    return registry.neighbouring_sensors(Tables(spark, root).sensor_registry, max_meters)


def daily_measures(spark: SparkSession, root: str) -> DataFrame:
    """Daily figures per city for every measurement inside the events."""
    return measures.daily_measures(Tables(spark, root).sensor_event)


def archive_cold_events(spark: SparkSession, root: str, as_of=REPORT_AS_OF, seconds: int = 2_592_000,
                        warehouse: str | None = None) -> DataFrame:
    """Move events past their retention from the event store to the readings, and return all archived readings.

    A run that was cut off is finished first.
    """
    t = Tables(spark, root)
    move = archive.EventArchive(Warehouse(spark, warehouse or run_folder(spark, "archive_cold_events")))
    move.load(t.sensor_event)
    move.finish()
    move.plan(t.sensor, as_of, seconds)
    move.finish()
    return move.archived()
