"""Report jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citygauge.jobs import REPORT_AS_OF
from citygauge.plans import reports
from citygauge.sources.sinks import write_json_documents
from citygauge.sources.tables import Tables
from citygauge.session import run_folder
from citygauge.operators.dimension import sensor_dim as build_sensor_dim


def sensor_dim(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return build_sensor_dim(t.sensor, t.sensor_type, t.city, t.country)


def top_anomalous_sensors(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days: int = 7,
                          n: int = 3) -> DataFrame:
    t = Tables(spark, root)
    return reports.top_anomalous_sensors(t.sensor_reading, t.sensor, t.sensor_type, t.city, as_of, days, n)


def traffic_heatmap(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return reports.traffic_heatmap(t.sensor_reading, t.sensor, t.sensor_type, t.city, as_of, days)


def reading_context(spark: SparkSession, root: str, as_of=REPORT_AS_OF, hours: int = 24) -> DataFrame:
    t = Tables(spark, root)
    return reports.reading_context(t.sensor_reading, t.sensor, t.sensor_type, t.city, as_of, hours)


def city_type_rollup(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days: int = 7) -> DataFrame:
    t = Tables(spark, root)
    return reports.city_type_rollup(t.sensor_reading, t.sensor, t.sensor_type, t.city, as_of, days)


def alert_sla_report(spark: SparkSession, root: str, as_of=REPORT_AS_OF, days: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return reports.alert_sla_report(t.alert, t.alert_type, t.sensor, t.city, as_of, days)


def sensor_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.sensor_hierarchy(t.country, t.city, t.sensor, t.sensor_type)


def city_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the per-city documents, write them as JSON lines and return them."""
    t = Tables(spark, root)
    docs = reports.city_documents(t.city, t.sensor, t.sensor_type, t.sensor_reading)
    out = out or f"{run_folder(spark, 'city_documents')}/documents"
    write_json_documents(docs, out)
    return docs
