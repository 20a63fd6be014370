"""View and serving jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citygauge.jobs import REPORT_AS_OF
from citygauge.plans import forecast, history, serving, views
from citygauge.plans.overview import CITY_OVERVIEW
from citygauge.session import run_folder
from citygauge.sources.sinks import write_json_records
from citygauge.sources.tables import Tables


def _status(t: Tables, as_of, stale_minutes: int = 15) -> DataFrame:
    return views.sensor_status(t.sensor, t.sensor_type, t.city, t.sensor_reading, t.alert, as_of, stale_minutes)


def sensor_status(spark: SparkSession, root: str, as_of=REPORT_AS_OF, stale_minutes: int = 15) -> DataFrame:
    return _status(Tables(spark, root), as_of, stale_minutes)


def filter_sensor_status(spark: SparkSession, root: str, as_of=REPORT_AS_OF, city_id=None,
                         status: str | None = None) -> DataFrame:
    return serving.filter_sensor_status(_status(Tables(spark, root), as_of), city_id, status)


def export_status_json(spark: SparkSession, root: str, as_of=REPORT_AS_OF, out: str | None = None) -> DataFrame:
    """Serialise the sensor status as camelCase JSON lines into ``out`` and return the records."""
    records = serving.status_records(_status(Tables(spark, root), as_of))
    out = out or f"{run_folder(spark, 'export_status_json')}/status"
    write_json_records(records, out)
    return spark.read.text(out).selectExpr("cast(get_json_object(value, '$.sensorId') as bigint) as sensor_id",
                                           "value as record")


def register_views(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> list[str]:
    """Make the four views over ``root`` available by name to SQL queries of this session."""
    found = {"sensor_status": sensor_status(spark, root, as_of), "hourly_trend": hourly_trend(spark, root),
             "city_health_scorecard": city_health_scorecard(spark, root, as_of),
             "alert_response": alert_response(spark, root)}
    for name, view in found.items():
        view.createOrReplaceTempView(name)
    return list(found)


def city_overview(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """One dashboard row per city, from the four views; they stay available by name."""
    register_views(spark, root, as_of)
    t = Tables(spark, root)
    return spark.sql(CITY_OVERVIEW, alerts=t.alert, sensors=t.sensor)


def hourly_trend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return views.hourly_trend(t.sensor_reading, t.sensor, t.sensor_type, t.city)


def city_health_scorecard(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return views.city_health_scorecard(t.country, t.city, t.sensor, t.sensor_type, t.sensor_reading, t.alert, as_of)


def alert_response(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return views.alert_response(t.alert, t.sensor, t.city, t.alert_type)


def search_readings(spark: SparkSession, root: str, city_id=None, type_code=None, from_ts=None, to_ts=None,
                    anomalies_only: bool = False, page: int = 1, page_size: int = 50) -> DataFrame:
    t = Tables(spark, root)
    return serving.search_readings(t.sensor_reading, t.sensor, t.sensor_type, t.city, city_id, type_code, from_ts,
                                   to_ts, anomalies_only, page, page_size)


def search_readings_total(spark: SparkSession, root: str, city_id=None, type_code=None, from_ts=None, to_ts=None,
                          anomalies_only: bool = False) -> DataFrame:
    t = Tables(spark, root)
    return serving.search_readings_total(t.sensor_reading, t.sensor, t.sensor_type, t.city, city_id, type_code,
                                         from_ts, to_ts, anomalies_only)


def city_snapshot(spark: SparkSession, root: str, city_id: int = 1, as_of=REPORT_AS_OF, hours: int = 24) -> DataFrame:
    t = Tables(spark, root)
    return serving.city_snapshot(t.sensor_reading, t.sensor, t.sensor_type, city_id, as_of, hours)


def sensor_performance(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    t = Tables(spark, root)
    return serving.sensor_performance(t.sensor_reading, t.sensor, t.sensor_type, t.city, t.country, limit)


def sensor_performance_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return serving.sensor_performance_hour_of_day(t.sensor_reading, t.sensor, t.sensor_type, t.city, t.country)


def alert_backlog(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Alerts still open per city and severity at the end of each day."""
    t = Tables(spark, root)
    return history.alert_backlog(t.alert, t.alert_type, t.sensor, t.city, as_of)


def sensor_status_history(spark: SparkSession, root: str, as_of=REPORT_AS_OF, stale_minutes: int = 15) -> DataFrame:
    """Sensors of each city by status at the end of each day."""
    t = Tables(spark, root)
    return history.sensor_status_history(t.sensor, t.sensor_type, t.city, t.sensor_reading, t.alert, as_of,
                                         stale_minutes)


def type_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How closely the hourly means of two sensor types move together in each city."""
    t = Tables(spark, root)
    return history.type_correlation(t.sensor_reading, t.sensor, t.sensor_type)


def forecast_hourly(spark: SparkSession, root: str, as_of=REPORT_AS_OF, hours: int = 24) -> DataFrame:
    """Expected hourly mean of every city and sensor type for the coming hours."""
    t = Tables(spark, root)
    return forecast.forecast_hourly(t.sensor_reading, t.sensor, as_of, hours)
