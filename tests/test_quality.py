"""Constraint checks over deliberately broken rows, made up for the tests."""

from __future__ import annotations

from citygauge.operators.quality import check_constraints
from helpers import dec, frame, lookups, reading, sensor


def test_violations(spark):
    countries, cities, types, alert_types = lookups(spark)
    sensors = frame(spark, "sensor", [sensor(1, "AB"), sensor(2, "ab "), sensor(3, "X", type_id=9, city_id=None)])
    readings = frame(spark, "sensor_reading", [reading(1, 1, 1, "2024-04-01 00:00:00"),
                                               reading(1, 5, 1, "2024-04-01 00:00:00")])
    alerts = frame(spark, "alert", [{"alert_id": 1, "sensor_id": 1, "alert_type_id": 1, "trigger_value": dec(1),
                                     "threshold_value": dec(1), "is_resolved": False, "notes": "n" * 1001}])
    bad_types = alert_types.unionByName(frame(spark, "alert_type", [
        {"alert_type_id": 8, "type_name": "X", "severity": 9}]))
    tables = {"country": countries, "city": cities, "sensor_type": types, "alert_type": bad_types,
              "sensor": sensors, "sensor_reading": readings, "alert": alerts}
    got = {tuple(r) for r in check_constraints(tables).collect()}
    assert got == {
        ("sensor", "unique", "sensor_code", 1), ("sensor", "unique", "sensor_code", 2),
        ("sensor", "not_null", "city_id", 3), ("sensor", "foreign_key", "sensor_type_id", 3),
        ("sensor_reading", "primary_key", "reading_id", 1), ("sensor_reading", "foreign_key", "sensor_id", 1),
        ("alert", "not_null", "alert_raised_at", 1), ("alert", "length", "notes", 1),
        ("alert_type", "range", "severity", 8),
    }


def test_duplicate_readings(spark):
    from citygauge.operators.quality import duplicate_readings
    rows = frame(spark, "sensor_reading", [
        reading(1, 1, 5, "2024-04-01 00:00:00", payload="p"), reading(7, 1, 5, "2024-04-01 00:00:00", payload="p"),
        reading(3, 1, 5, "2024-04-01 00:00:00", payload="q"), reading(4, 2, 5, "2024-04-01 00:00:00"),
        reading(9, 2, 5, "2024-04-01 00:00:00"), reading(5, 2, 6, "2024-04-01 00:00:00")])
    got = sorted((r.reading_id, r.first_reading_id, r.copies) for r in duplicate_readings(rows).collect())
    assert got == [(7, 1, 2), (9, 4, 2)]
