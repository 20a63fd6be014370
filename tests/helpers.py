"""Builders for small hand-made tables in the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from citygauge.sources import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def dec(x) -> Decimal:
    return Decimal(str(x))


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s schema; columns missing from a row are null."""
    schema = schemas.TABLES[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def reading(rid, sid, value, at, anomaly=False, payload=None):
    t = ts(at)
    return {"reading_id": rid, "sensor_id": sid, "reading_value": dec(value), "reading_at": t,
            "raw_payload": payload, "is_anomaly": anomaly, "reading_hour": t.hour}


def sensor(sid, code, type_id=1, city_id=1, active=True):
    return {"sensor_id": sid, "sensor_code": code, "sensor_type_id": type_id, "city_id": city_id,
            "is_active": active, "created_at": ts("2024-01-01 00:00:00"), "updated_at": ts("2024-01-01 00:00:00")}


def lookups(spark):
    """Country, city, sensor_type and alert_type rows shaped like the operational lookups.

    The names and ids are made up for the tests.
    """
    countries = frame(spark, "country", [
        {"country_id": 1, "country_code": "AA", "country_name": "Alpha"},
        {"country_id": 2, "country_code": "BB", "country_name": "Beta"}])
    cities = frame(spark, "city", [
        {"city_id": 1, "city_name": "North ", "country_id": 1, "latitude": dec("1.000000"),
         "longitude": dec("2.000000"), "created_at": ts("2020-01-01 00:00:00")},
        {"city_id": 2, "city_name": "South", "country_id": 1, "latitude": dec("1.000000"),
         "longitude": dec("2.000000"), "created_at": ts("2020-01-01 00:00:00")},
        {"city_id": 3, "city_name": "Empty", "country_id": 2, "latitude": dec("1.000000"),
         "longitude": dec("2.000000"), "created_at": ts("2020-01-01 00:00:00")}])
    types = frame(spark, "sensor_type", [
        {"sensor_type_id": 1, "type_code": "AIR_QUALITY", "type_description": "air", "unit": "AQI"},
        {"sensor_type_id": 2, "type_code": "TRAFFIC", "type_description": "traffic", "unit": "vehicles/hr"},
        {"sensor_type_id": 3, "type_code": "NOISE", "type_description": "noise", "unit": "dB"}])
    alert_types = frame(spark, "alert_type", [
        {"alert_type_id": 1, "type_name": "ANOMALY_DETECTED", "severity": 3},
        {"alert_type_id": 2, "type_name": "THRESHOLD_BREACH", "severity": 4},
        {"alert_type_id": 4, "type_name": "DATA_QUALITY", "severity": 2},
        {"alert_type_id": 5, "type_name": "anomaly_detected ", "severity": 2}])
    return countries, cities, types, alert_types
