"""Alert resolution.

Requests apply in (requested_at, request_id) order, and an alert once resolved
stays resolved, so for each alert only its first request can be confirmed, and
only if the alert was open. That reduces the sequential procedure to one
min-by aggregate per alert: no per-alert loop and no window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESOLVED_COLUMNS = ["alert_id", "sensor_id", "alert_type_id", "alert_raised_at", "alert_resolved_at",
                    "is_resolved", "notes"]


def first_requests(requests: DataFrame) -> DataFrame:
    """The earliest request per alert: alert_id, request_id, requested_at, notes."""
    first = F.min(F.struct("requested_at", "request_id", "notes")).alias("__r")
    return (requests.groupBy("alert_id").agg(first)
            .select("alert_id", F.col("__r.request_id").alias("request_id"),
                    F.col("__r.requested_at").alias("requested_at"), F.col("__r.notes").alias("request_notes")))


def confirmations(alerts: DataFrame, requests: DataFrame) -> DataFrame:
    """Alerts that a request resolves: open alerts with their first request."""
    open_alerts = alerts.where(~F.col("is_resolved")).select("alert_id")
    return first_requests(requests).join(open_alerts, "alert_id", "left_semi")


def resolve_alerts(alerts: DataFrame, requests: DataFrame) -> DataFrame:
    """The state of every alert after applying the requests; never deletes or inserts.

    A confirmed alert becomes resolved at the request time, taking the
    request's notes when given (blank counts as given).
    """
    confirmed = confirmations(alerts, requests).withColumn("__hit", F.lit(True))
    joined = alerts.join(confirmed.drop("request_id"), "alert_id", "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    updates = {
        "is_resolved": F.when(hit, F.lit(True)).otherwise(F.col("is_resolved")),
        "alert_resolved_at": F.when(hit, F.col("requested_at")).otherwise(F.col("alert_resolved_at")),
        "notes": F.when(hit, F.coalesce(F.col("request_notes"), F.col("notes"))).otherwise(F.col("notes")),
    }
    return joined.select(*[updates.get(c, F.col(c)).alias(c) for c in alerts.columns])


def resolution_outcomes(alerts: DataFrame, requests: DataFrame, sensors: DataFrame,
                        alert_types: DataFrame) -> DataFrame:
    """Per request: confirmed, already_resolved or not_found, with confirmation details."""
    known = alerts.select("alert_id", "is_resolved", "sensor_id", "alert_type_id", F.lit(True).alias("__known"))
    first = first_requests(requests).select("alert_id", F.col("request_id").alias("__first"))
    joined = (requests.select("request_id", "alert_id", "requested_at")
              .join(known, "alert_id", "left").join(first, "alert_id", "left")
              .join(sensors.select("sensor_id", "sensor_code"), "sensor_id", "left")
              .join(F.broadcast(alert_types.select("alert_type_id", "type_name")), "alert_type_id", "left"))
    outcome = (F.when(F.col("__known").isNull(), "not_found")
               .when(F.col("is_resolved") | (F.col("request_id") != F.col("__first")), "already_resolved")
               .otherwise("confirmed"))
    confirmed = outcome == "confirmed"
    return joined.select(
        "request_id", "alert_id", outcome.alias("outcome"),
        F.when(confirmed, F.lit(True)).alias("is_resolved"),
        F.when(confirmed, F.col("requested_at")).alias("alert_resolved_at"),
        F.when(confirmed, F.col("sensor_code")).alias("sensor_code"),
        F.when(confirmed, F.col("type_name")).alias("type_name"))
