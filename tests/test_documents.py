"""Document queries on a small registry and event sample, with the expected results worked out by hand.

The registry documents and events below are made up for the tests.
"""

from __future__ import annotations

import pytest

from citygauge.operators import documents as docs
from citygauge.sources.tables import registry_columns
from helpers import frame, ts

AS_OF = ts("2031-06-10 18:00:00")


@pytest.fixture(scope="module")
def registry(spark):
    def doc(code, kind, desc, city, lng, lat, critical):
        return {"sensor_code": code, "sensor_type": kind, "description": desc,
                "city": {"code": city[:2].upper(), "name": city, "country": "XX"},
                "location": {"type": "Point", "coordinates": [lng, lat]}, "unit": "u",
                "thresholds": {"warning": critical / 2, "critical": critical}, "is_active": True,
                "installed_at": ts("2030-02-02 00:00:00"), "tags": []}
    # Places on the equator and the zero meridian, where a degree is 111.319 km.
    return frame(spark, "sensor_registry", [
        doc("ZED-N-7", "NOISE", "Microphone by the old mill", "Zedham", 0.1, 0.0, 60.0),
        doc("ZED-H-2", "HUMIDITY", "Hygrometer in the mill garden, mill side", "Zedham", 0.0, 0.3, 95.0),
        doc("ARK-N-1", "NOISE", "Microphone at the harbour", "Arkby", 5.0, 5.0, 80.0)])


@pytest.fixture(scope="module")
def events(spark):
    def event(at, code, value, odd, kind="NOISE"):
        return {"timestamp": ts(f"2031-06-10 {at}"), "metadata": {"sensor_code": code, "city": code[:2], "type": kind},
                "value": value, "is_anomaly": odd, "raw": {"k": 1.0}}
    return frame(spark, "sensor_event", [
        event("15:10:00", "ZED-N-7", 64.0, True), event("15:50:00", "ZED-N-7", 40.0, False),
        event("16:20:00", "ZED-H-2", 600.0, False, "HUMIDITY"), event("17:30:00", "ZED-H-2", 104.0, False, "HUMIDITY"),
        event("17:40:00", "ARK-N-1", 12.0, True)])


def test_hourly_stats(events):
    rows = docs.hourly_event_stats(events, AS_OF).collect()
    assert len(rows) == 4
    assert sorted(r.anomaly_rate_pct for r in rows) == [0.0, 0.0, 50.0, 100.0]


def test_facets(events):
    assert [(r.city, r["count"], r.avg) for r in docs.events_by_city(events, AS_OF).collect()] == [
        ("ZE", 4, 202.0), ("AR", 1, 12.0)]
    assert [(r.type, r["count"], r.anomalies) for r in docs.events_by_type(events, AS_OF).collect()] == [
        ("NOISE", 3, 2), ("HUMIDITY", 2, 0)]
    histogram = [(r.bucket, r["count"]) for r in docs.value_histogram(events, AS_OF).collect()]
    assert histogram == [("0", 2), ("50", 1), ("100", 1), ("500+", 1)]
    summary = docs.event_summary(events, AS_OF).first()
    assert (summary.total_readings, summary.total_anomalies, summary.overall_avg) == (5, 2, 164.0)
    facets = docs.event_facets(events, AS_OF).first()
    assert [(b.bucket, b["count"]) for b in facets.value_histogram] == histogram
    assert [t.type for t in facets.by_type] == ["NOISE", "HUMIDITY"]
    assert facets.by_city[0].city == "ZE" and facets.summary[0].total_readings == 5
    later = ts("2032-01-01 00:00:00")
    assert docs.event_summary(events, later).count() == 0 and docs.event_facets(events, later).first().summary == []


def test_histogram_edges(spark):
    rows = frame(spark, "sensor_event", [{"timestamp": AS_OF, "value": v} for v in (-1.0, None, 500.0, 499.9)])
    assert [(r.bucket, r["count"]) for r in docs.value_histogram(rows, AS_OF).collect()] == [("300", 1), ("500+", 3)]
    half = frame(spark, "sensor_event", [{"timestamp": AS_OF, "value": 0.125}])
    assert docs.hourly_event_stats(half, AS_OF).first().avg_value == 0.12


def test_registry_queries(events, registry):
    enriched = docs.enrich_anomalies(events, registry).collect()
    assert sorted((e.value, e.exceeded_critical) for e in enriched) == [(12.0, False), (64.0, True)]
    assert docs.sensors_near(registry, 0.0, 0.0, 11_000).count() == 0
    near = [(r.sensor_code, r.distance_km) for r in docs.sensors_near(registry, 0.0, 0.0, 40_000).collect()]
    assert near == [("ZED-N-7", pytest.approx(11.132, abs=0.002)), ("ZED-H-2", pytest.approx(33.396, abs=0.002))]
    assert [r.sensor_code for r in docs.search_sensors(registry, "garden hygrometer").collect()] == ["ZED-H-2"]
    assert [r.sensor_code for r in docs.active_sensors(registry).collect()] == ["ARK-N-1", "ZED-H-2", "ZED-N-7"]
    flat = registry_columns(registry).where("sensor_code = 'ZED-H-2'").first()
    assert (flat.lng, flat.lat, flat.critical) == (0.0, 0.3, 95.0)


def test_find_events(spark):
    rows = frame(spark, "sensor_event", [
        {"timestamp": ts(f"2031-06-10 0{n}:00:00"), "metadata": {"sensor_code": "Q", "city": "Q", "type": "AIR_QUALITY"},
         "value": value} for n, value in enumerate((31.0, 29.0, 4000.0))])
    assert [r.value for r in docs.find_events(rows, ts("2031-06-01 00:00:00")).collect()] == [29.0, 31.0]


def test_retention_split(events):
    kept, expired = docs.split_expired(events, ts("2031-06-10 18:00:00"), seconds=3600)
    assert sorted(r.value for r in kept.collect()) == [12.0, 104.0] and expired.count() == 3
