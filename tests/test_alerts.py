"""Alert resolution requests applied in order."""

from __future__ import annotations

from citygauge.operators import alerts as ops
from helpers import dec, frame, lookups, sensor, ts


def test_second_request_rejected_and_notes_kept(spark):
    *_, alert_types = lookups(spark)
    sensors = frame(spark, "sensor", [sensor(1, "a")])
    alerts = frame(spark, "alert", [
        {"alert_id": 1, "sensor_id": 1, "alert_type_id": 1, "trigger_value": dec(1), "threshold_value": dec(1),
         "alert_raised_at": ts("2024-04-01 00:00:00"), "is_resolved": False, "notes": "old"},
        {"alert_id": 2, "sensor_id": 1, "alert_type_id": 9, "trigger_value": dec(1), "threshold_value": dec(1),
         "alert_raised_at": ts("2024-04-01 00:00:00"), "is_resolved": True}])
    requests = frame(spark, "alert_resolution", [
        {"request_id": 11, "alert_id": 1, "requested_at": ts("2024-04-02 00:00:00")},
        {"request_id": 10, "alert_id": 1, "requested_at": ts("2024-04-02 00:00:00"), "notes": " "},
        {"request_id": 12, "alert_id": 2, "requested_at": ts("2024-04-02 00:00:00")},
        {"request_id": 13, "alert_id": 7, "requested_at": ts("2024-04-02 00:00:00")}])
    state = {r.alert_id: r for r in ops.resolve_alerts(alerts, requests).collect()}
    assert state[1].is_resolved and state[1].notes == " " and state[1].alert_resolved_at is not None
    assert state[2].alert_resolved_at is None
    out = {r.request_id: r for r in ops.resolution_outcomes(alerts, requests, sensors, alert_types).collect()}
    assert [out[i].outcome for i in (10, 11, 12, 13)] == ["confirmed", "already_resolved", "already_resolved",
                                                         "not_found"]
    assert out[10].sensor_code == "a" and out[10].type_name == "ANOMALY_DETECTED" and out[11].is_resolved is None
