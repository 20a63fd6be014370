"""Each query with a reference SQL statement equals that statement run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import duckdb
import pytest

from citygauge.jobs import documents, ingest, quality, reports, rollups, views
from citygauge.sql import reference_sql

JOBS = {
    "sensor_dim": reports.sensor_dim,
    "top_anomalous_sensors": reports.top_anomalous_sensors,
    "reading_context": reports.reading_context,
    "traffic_heatmap": reports.traffic_heatmap,
    "city_type_rollup": reports.city_type_rollup,
    "alert_sla_report": reports.alert_sla_report,
    "sensor_hierarchy": reports.sensor_hierarchy,
    "sensor_status": views.sensor_status,
    "filter_sensor_status": views.filter_sensor_status,
    "export_status_json": views.export_status_json,
    "city_health_scorecard": views.city_health_scorecard,
    "alert_response": views.alert_response,
    "alert_backlog": views.alert_backlog,
    "sensor_status_history": views.sensor_status_history,
    "type_correlation": views.type_correlation,
    "reconcile_registry": documents.reconcile_registry,
    "neighbouring_sensors": documents.neighbouring_sensors,
    "hourly_trend": views.hourly_trend,
    "search_readings": views.search_readings,
    "search_readings_total": views.search_readings_total,
    "city_snapshot": views.city_snapshot,
    "sensor_performance": views.sensor_performance,
    "sensor_performance_hour_of_day": views.sensor_performance_hour_of_day,
    "hourly_event_stats": documents.hourly_event_stats,
    "events_by_city": documents.events_by_city,
    "events_by_type": documents.events_by_type,
    "value_histogram": documents.value_histogram,
    "event_summary": documents.event_summary,
    "find_events": documents.find_events,
    "enrich_anomalies": documents.enrich_anomalies,
    "sensors_near": documents.sensors_near,
    "read_documents": documents.read_documents,
    "active_sensors": documents.active_sensors,
    "expire_events": documents.expire_events,
    "search_sensors": documents.search_sensors,
    "daily_measures": documents.daily_measures,
    "refresh_hourly_snapshot": rollups.refresh_hourly_snapshot,
    "refresh_daily_summary": rollups.refresh_daily_summary,
    "daily_summary_history": rollups.daily_summary_history,
    "backfill_snapshots": rollups.backfill_snapshots,
    "sensor_time_grid": rollups.sensor_time_grid,
    "missing_readings": rollups.missing_readings,
    "flag_anomalies": ingest.flag_anomalies,
    "decode_messages": ingest.decode_messages,
    "ingest_messages": ingest.ingest_messages,
    "bulk_ingest": ingest.bulk_ingest,
    "bulk_ingest_rollup": ingest.bulk_ingest_rollup,
    "bulk_ingest_arrival_stamped": ingest.bulk_ingest_arrival_stamped,
    "raise_alerts": ingest.raise_alerts,
    "raise_threshold_alerts": ingest.raise_threshold_alerts,
    "touch_sensors": ingest.touch_sensors,
    "city_documents": reports.city_documents,
    "event_facets": documents.event_facets,
    "dead_letter_messages": ingest.dead_letter_messages,
    "resolve_sensors": ingest.resolve_sensors,
    "conform_readings": ingest.conform_readings,
    "shred_bulk": ingest.shred_bulk,
    "bulk_ingest_summary": ingest.bulk_ingest_summary,
    "resolve_alert_requests": ingest.resolve_alert_requests,
    "resolve_alerts": ingest.resolve_alerts,
    "check_constraints": quality.check_constraints,
    "sensor_drift": quality.sensor_drift,
    "duplicate_readings": quality.duplicate_readings,
    "sensor_uptime": rollups.sensor_uptime,
}

SQL = reference_sql()


def _json_value(value):
    """Parsed JSON with numbers compared by value (73 and 73.0 are the same number)."""
    if isinstance(value, dict):
        return tuple(sorted((k, _json_value(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(_json_value(v) for v in value)
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def _norm(value):
    if isinstance(value, str) and value[:1] in "{[":
        try:
            parsed = json.loads(value, parse_float=Decimal, parse_int=Decimal)
        except ValueError:
            return ("v", repr(value))
        return ("j", repr(_json_value(parsed)))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, float):
        return ("n", Decimal(repr(round(value, 6))).normalize())
    if isinstance(value, (Decimal, int)) and not isinstance(value, bool):
        return ("n", Decimal(value).normalize())
    if hasattr(value, "asDict"):
        return ("d", tuple(sorted((k, _norm(v)) for k, v in value.asDict().items())))
    if isinstance(value, dict):
        return ("d", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    return ("v", repr(value))


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(small):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(small, name)}')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, small, duck, name):
    got = JOBS[name](spark, small)
    expected = duck.execute(SQL[name]).fetchall()
    rows = [tuple(_norm(v) for v in r) for r in got.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(rows) == len(want)
    assert sorted(rows, key=repr) == sorted(want, key=repr)


def test_every_statement_has_a_query():
    assert set(SQL) <= set(JOBS)
