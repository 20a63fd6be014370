"""Declared schemas of every table the library reads or writes.

Relational tables mirror the operational database (snake_case names); document
tables keep their nested shape. Ids are bigint, measurements decimal(18,4),
coordinates decimal(9,6), all times UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURE = T.DecimalType(18, 4)
COORD = T.DecimalType(9, 6)
ID = T.LongType()
TS = T.TimestampType()
STR = T.StringType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COUNTRY = _struct(("country_id", ID), ("country_code", STR), ("country_name", STR))

SENSOR_TYPE = _struct(("sensor_type_id", ID), ("type_code", STR), ("type_description", STR), ("unit", STR))

ALERT_TYPE = _struct(("alert_type_id", ID), ("type_name", STR), ("severity", T.ShortType()), ("description", STR))

CITY = _struct(("city_id", ID), ("city_name", STR), ("country_id", ID), ("latitude", COORD),
               ("longitude", COORD), ("population", ID), ("created_at", TS))

SENSOR = _struct(("sensor_id", ID), ("sensor_code", STR), ("sensor_type_id", ID), ("city_id", ID),
                 ("location_desc", STR), ("latitude", COORD), ("longitude", COORD),
                 ("is_active", T.BooleanType()), ("installed_at", TS), ("created_at", TS), ("updated_at", TS))

SENSOR_READING = _struct(("reading_id", ID), ("sensor_id", ID), ("reading_value", MEASURE), ("reading_at", TS),
                         ("raw_payload", STR), ("is_anomaly", T.BooleanType()), ("reading_hour", T.IntegerType()))

ALERT = _struct(("alert_id", ID), ("sensor_id", ID), ("alert_type_id", ID), ("trigger_value", MEASURE),
                ("threshold_value", MEASURE), ("alert_raised_at", TS), ("alert_resolved_at", TS),
                ("is_resolved", T.BooleanType()), ("notes", STR))

ALERT_RESOLUTION = _struct(("request_id", ID), ("alert_id", ID), ("requested_at", TS), ("notes", STR))

READING_MESSAGE = _struct(("message_id", ID), ("enqueued_at", TS), ("dequeue_count", T.IntegerType()),
                          ("body", STR))

# Records of a partitioned queue: partition and offset identify a record.
QUEUE_RECORD = _struct(("value", STR), ("timestamp", TS), ("partition", T.IntegerType()), ("offset", ID))

BULK_PAYLOAD = _struct(("payload_id", ID), ("received_at", TS), ("body", STR))

CITY_REF = _struct(("code", STR), ("name", STR), ("country", STR))
GEO_POINT = _struct(("type", STR), ("coordinates", T.ArrayType(T.DoubleType())))
THRESHOLDS = _struct(("warning", T.DoubleType()), ("critical", T.DoubleType()))

SENSOR_REGISTRY = _struct(("sensor_code", STR), ("sensor_type", STR), ("description", STR), ("city", CITY_REF),
                          ("location", GEO_POINT), ("unit", STR), ("thresholds", THRESHOLDS),
                          ("is_active", T.BooleanType()), ("installed_at", TS), ("tags", T.ArrayType(STR)))

EVENT_METADATA = _struct(("sensor_code", STR), ("city", STR), ("type", STR))

SENSOR_EVENT = _struct(("timestamp", TS), ("metadata", EVENT_METADATA), ("value", T.DoubleType()),
                       ("is_anomaly", T.BooleanType()), ("raw", T.MapType(STR, T.DoubleType())))

# Gold tables written by the rollups.
ANALYTICS_SNAPSHOT = _struct(("snapshot_id", ID), ("city_id", ID), ("sensor_type_id", ID), ("snapshot_hour", TS),
                             ("avg_value", MEASURE), ("min_value", MEASURE), ("max_value", MEASURE),
                             ("reading_count", ID), ("alert_count", ID), ("computed_at", TS))

CITY_DAILY_SUMMARY = _struct(("city_id", ID), ("summary_date", T.DateType()), ("sensor_type_id", ID),
                             ("avg_value", MEASURE), ("min_value", MEASURE), ("max_value", MEASURE),
                             ("total_readings", ID), ("total_anomalies", ID), ("health_score", T.ShortType()),
                             ("computed_at", TS))

# Hourly figures that merge into any longer period.
ROLLUP_PARTIAL = _struct(("city_id", ID), ("sensor_type_id", ID), ("snapshot_hour", TS), ("total", T.DecimalType(38, 4)),
                         ("n", ID), ("min_value", MEASURE), ("max_value", MEASURE), ("flagged", ID), ("appended", ID),
                         ("day", T.DateType()))

TABLES = {
    "country": COUNTRY,
    "sensor_type": SENSOR_TYPE,
    "alert_type": ALERT_TYPE,
    "city": CITY,
    "sensor": SENSOR,
    "sensor_reading": SENSOR_READING,
    "alert": ALERT,
    "alert_resolution": ALERT_RESOLUTION,
    "reading_message": READING_MESSAGE,
    "bulk_payload": BULK_PAYLOAD,
    "sensor_registry": SENSOR_REGISTRY,
    "sensor_event": SENSOR_EVENT,
    "analytics_snapshot": ANALYTICS_SNAPSHOT,
    "city_daily_summary": CITY_DAILY_SUMMARY,
}
