"""Ingest jobs: queue messages, bulk payloads, scoring, alerts and alert resolution.

Each job writes its facts into a warehouse folder (a fresh run folder unless
one is given) and returns its per-row outcome. Outcomes are staged once, so
every table written from them reuses the same computed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.jobs import REPORT_AS_OF
from citygauge.operators import alerts as alert_ops
from citygauge.operators import ingest as ing
from citygauge.operators.baseline import flag_anomalies as flag_stored
from citygauge.operators.rollups import (SNAPSHOT_COLUMNS, daily_from_partials, hourly_from_partials, hourly_rollup,
                                         merge_figures)
from citygauge.operators.thresholds import threshold_alerts
from citygauge.session import run_folder
from citygauge.sources.tables import Tables
from citygauge.sources.warehouse import Warehouse


def _warehouse(spark: SparkSession, job: str, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or run_folder(spark, job))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return ing.decode_messages(Tables(spark, root).reading_message)


def resolve_sensors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ing.resolve_sensors(ing.decode_messages(t.reading_message), t.sensor)


def conform_readings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ing.conform_readings(ing.decode_messages(t.reading_message), t.sensor)


def dead_letter_messages(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append undecodable messages to the dead-letter folder (replays add nothing) and return them."""
    wh = _warehouse(spark, "dead_letter_messages", warehouse)
    letters = wh.materialize(ing.dead_letters(Tables(spark, root).reading_message), "dead_letters")
    wh.append_dead_letters(letters)
    return letters


def flag_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return flag_stored(Tables(spark, root).sensor_reading)


def raise_alerts(spark: SparkSession, root: str, threshold=None, warehouse: str | None = None) -> DataFrame:
    """Raise alerts for the stored readings flagged by the baseline rule and append them."""
    t = Tables(spark, root)
    wh = _warehouse(spark, "raise_alerts", warehouse)
    alerts = wh.materialize(ing.raise_alerts(flag_stored(t.sensor_reading), t.alert_type, threshold), "alerts")
    wh.append_alerts(alerts)
    return alerts


def raise_threshold_alerts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Raise alerts for the stored readings above their sensor's critical level and append them."""
    t = Tables(spark, root)
    wh = _warehouse(spark, "raise_threshold_alerts", warehouse)
    alerts = wh.materialize(threshold_alerts(wh.stored_readings(t.sensor_reading), t.sensor, t.sensor_registry,
                                             t.alert_type), "threshold-alerts")
    wh.append_alerts(alerts)
    return alerts.drop("alert_resolved_at", "notes")


def touch_sensors(spark: SparkSession, root: str, as_of=REPORT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Stamp updated_at on sensors with accepted messages and rewrite the sensor table."""
    t = Tables(spark, root)
    resolved = ing.resolve_sensors(ing.decode_messages(t.reading_message), t.sensor)
    reporting = resolved.where(F.col("reject_reason").isNull())
    wh = _warehouse(spark, "touch_sensors", warehouse)
    written = wh.write_sensors(ing.touch_sensors(wh.sensors(t.sensor), reporting, as_of))
    return written.select("sensor_id", "sensor_code", "sensor_type_id", "city_id", "is_active", "updated_at")


def ingest_messages(spark: SparkSession, root: str, as_of=REPORT_AS_OF, threshold=None,
                    warehouse: str | None = None) -> DataFrame:
    """Batch ingest of queue messages: outcomes, appended readings and alerts, touched sensors, dead letters."""
    t = Tables(spark, root)
    wh = _warehouse(spark, "ingest_messages", warehouse)
    stored = wh.stored_readings(t.sensor_reading)
    outcomes, readings, alerts, letters = ing.message_outcomes(
        t.reading_message, t.sensor, stored, t.alert_type, threshold, wh.materialize, wh.appended_readings())
    outcomes = wh.materialize(outcomes, "outcomes")
    wh.append_alerts(alerts)  # first, so that a stored reading always has its alert
    wh.append_readings(readings)
    wh.append_dead_letters(letters)
    wh.write_sensors(ing.touch_sensors(wh.sensors(t.sensor), outcomes.where(F.col("outcome") == "accepted"), as_of))
    return outcomes


def _bulk(spark: SparkSession, root: str, job: str, arrival_stamped: bool, as_of, threshold, warehouse):
    t = Tables(spark, root)
    wh = _warehouse(spark, job, warehouse)
    stored = wh.stored_readings(t.sensor_reading)
    outcomes, readings, alerts = ing.bulk_outcomes(t.bulk_payload, t.sensor, stored, t.alert_type, arrival_stamped,
                                                   threshold, wh.materialize, wh.appended_readings())
    outcomes = wh.materialize(outcomes, "outcomes")
    wh.append_alerts(alerts)  # first, so that a stored reading always has its alert
    wh.append_readings(readings)
    wh.write_sensors(ing.touch_sensors(wh.sensors(t.sensor), outcomes.where(F.col("outcome") == "success"), as_of))
    return t, wh, outcomes, readings


def bulk_ingest(spark: SparkSession, root: str, as_of=REPORT_AS_OF, threshold=None,
                warehouse: str | None = None) -> DataFrame:
    return _bulk(spark, root, "bulk_ingest", False, as_of, threshold, warehouse)[2]


def bulk_ingest_arrival_stamped(spark: SparkSession, root: str, as_of=REPORT_AS_OF, threshold=None,
                                warehouse: str | None = None) -> DataFrame:
    return _bulk(spark, root, "bulk_ingest_arrival_stamped", True, as_of, threshold, warehouse)[2]


def bulk_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    elements = ing.bulk_elements(t.bulk_payload, t.sensor)
    return ing.bulk_summary(t.bulk_payload, elements)


def bulk_ingest_rollup(spark: SparkSession, root: str, as_of=REPORT_AS_OF, threshold=None,
                       warehouse: str | None = None) -> DataFrame:
    """Bulk ingest, then refresh the hourly snapshots of every (city, type, hour) the new readings touch."""
    t, wh, outcomes, readings = _bulk(spark, root, "bulk_ingest_rollup", False, as_of, threshold, warehouse)
    stored = wh.stored_readings(t.sensor_reading).join(readings.select("reading_id"), "reading_id", "left_anti")
    snaps = wh.materialize(rollup_touched_hours(stored, readings, t.sensor), "touched_snapshots")
    wh.upsert_snapshots(snaps, as_of)
    return snaps


def rollup_touched_hours(stored: DataFrame, new: DataFrame, sensors: DataFrame) -> DataFrame:
    """Snapshot rows over stored plus new readings, for the (city, type, hour) keys the new readings touch."""
    keys = ["city_id", "sensor_type_id", "snapshot_hour"]
    touched = (new.select("sensor_id", F.date_trunc("hour", "reading_at").alias("snapshot_hour"))
               .join(sensors.select("sensor_id", "city_id", "sensor_type_id"), "sensor_id")
               .select(*keys).distinct())
    cols = ["sensor_id", "reading_value", "reading_at", "is_anomaly"]
    # Only stored readings of the hours that new readings touch are needed.
    hours = touched.select("snapshot_hour").distinct()
    stored_hours = (stored.select(*cols).withColumn("snapshot_hour", F.date_trunc("hour", "reading_at"))
                    .join(hours, "snapshot_hour", "left_semi").select(*cols))
    everything = stored_hours.unionByName(new.select(*cols))
    return hourly_rollup(everything, sensors).join(touched, keys, "left_semi").select(*SNAPSHOT_COLUMNS)


def resolve_alerts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Apply resolution requests and rewrite only the alert partitions that change."""
    return _resolve(_warehouse(spark, "resolve_alerts", warehouse), Tables(spark, root)).select(
        *alert_ops.RESOLVED_COLUMNS)


def _resolve(wh: Warehouse, t: Tables) -> DataFrame:
    """All alerts of the warehouse after the resolution requests, which are written to it."""
    before = wh.materialize(wh.load_alerts(t.alert), "alerts-before")
    new_state = wh.materialize(alert_ops.resolve_alerts(before, t.alert_resolution), "alerts-after")
    wh.write_alerts_resolved(before, new_state)
    return new_state


def refresh_warehouse(spark: SparkSession, root: str, as_of=REPORT_AS_OF, threshold=None,
                      warehouse: str | None = None) -> DataFrame:
    """Ingest messages and bulk payloads, resolve alerts, bring both rollups up to date and report every day.

    Readings of both sources are scored together, so neither has to come first.
    The rollups are merged from stored hourly figures; only days that gained
    readings are read again.
    """
    t = Tables(spark, root)
    wh = _warehouse(spark, "refresh_warehouse", warehouse)
    decoded = wh.materialize(ing.decode(t.reading_message).where(~F.col("dropped")), "decoded")
    columns = ["reading_id", "sensor_id", "reading_at", "reading_value", "raw_payload"]
    elements = ing.element_readings(ing.bulk_elements(t.bulk_payload, t.sensor))
    new = wh.materialize(ing.message_readings(decoded, t.sensor).select(*columns).unionByName(
        elements.withColumnRenamed("raw_element", "raw_payload").select(*columns)), "new-readings")
    scored, alerts = ing.score_and_alert(new, wh.stored_readings(t.sensor_reading), t.alert_type, ["raw_payload"],
                                         threshold, wh.materialize, wh.appended_readings())
    wh.append_alerts(alerts)  # first, so that a stored reading always has its alert
    wh.append_readings(scored.withColumn("reading_hour", F.hour("reading_at")))
    wh.append_dead_letters(ing.malformed(decoded))
    wh.write_sensors(ing.touch_sensors(wh.sensors(t.sensor), new, as_of))
    alerts_now = _resolve(wh, t)

    changed = wh.refresh_partials(t.sensor_reading, t.sensor)
    wh.upsert_snapshots(hourly_from_partials(changed), as_of)
    wh.upsert_daily(daily_from_partials(changed, as_of))
    return daily_report(wh.partials(), alerts_now, t.sensor)


def daily_report(partials: DataFrame, alerts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Figures per (city, UTC date, type) with the new readings among them and the alerts of that date still open."""
    keys = ["city_id", "summary_date", "sensor_type_id"]
    days = merge_figures(partials.withColumnRenamed("day", "summary_date"), keys, ("flagged", "appended"))
    still_open = (alerts.where(~F.col("is_resolved"))
                  .groupBy("sensor_id", F.to_date("alert_raised_at").alias("summary_date")).count()
                  .join(sensors.select("sensor_id", "city_id", "sensor_type_id"), "sensor_id")
                  .groupBy(*keys).agg(F.sum("count").alias("open_alerts")))
    return days.join(still_open, keys, "left").select(
        *keys, "avg_value", "min_value", "max_value", F.col("n").alias("total_readings"),
        F.col("appended").alias("new_readings"), F.col("flagged").alias("total_anomalies"),
        F.coalesce("open_alerts", F.lit(0).cast("long")).alias("open_alerts"))


def resolve_alert_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return alert_ops.resolution_outcomes(t.alert, t.alert_resolution, t.sensor, t.alert_type)


def shred_bulk(spark: SparkSession, root: str) -> DataFrame:
    return ing.shred_bulk(Tables(spark, root).bulk_payload).drop("received_at")
