"""Plan shape: time filters reach the Parquet scan, batch plans run no Python, columns are pruned."""

from __future__ import annotations

import pytest

from citygauge.jobs import documents, ingest, quality, reports, views


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


TIME_FILTERED = {
    "top_anomalous_sensors": reports.top_anomalous_sensors,
    "traffic_heatmap": reports.traffic_heatmap,
    "reading_context": reports.reading_context,
    "city_type_rollup": reports.city_type_rollup,
    "city_health_scorecard": views.city_health_scorecard,
    "refresh_daily_summary": None,
}


@pytest.mark.parametrize("name", sorted(TIME_FILTERED))
def test_time_filter_is_pushed_to_the_scan(spark, small, name):
    if name == "refresh_daily_summary":
        from citygauge.operators.rollups import refresh_daily_summary
        from citygauge.sources.tables import Tables
        t = Tables(spark, small)
        df = refresh_daily_summary(t.sensor_reading, t.sensor, "2024-05-01 00:00:00")
    else:
        df = TIME_FILTERED[name](spark, small)
    plan = physical(df)
    scans = [line for line in plan.splitlines() if "sensor_reading.parquet" in line or "FileScan parquet" in line]
    assert any("reading_at" in line and "PushedFilters: [" in line for line in scans), plan


@pytest.mark.parametrize("job", [reports.top_anomalous_sensors, views.hourly_trend, views.sensor_status,
                                 documents.event_facets, reports.city_documents])
def test_batch_plans_run_no_python(spark, small, job):
    df = job(spark, small)
    plan = physical(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_report_reads_only_needed_columns(spark, small):
    plan = physical(reports.top_anomalous_sensors(spark, small))
    reading_scans = [line for line in plan.splitlines() if "sensor_reading.parquet" in line]
    assert reading_scans and all("raw_payload" not in line and "reading_value" not in line for line in reading_scans)


@pytest.mark.parametrize("job, table, scans", [
    (quality.check_constraints, "sensor_reading", 2), (reports.reading_context, "sensor_reading", 2),
    (views.search_readings, "sensor_reading", 1), (views.sensor_performance, "sensor_reading", 1),
    (ingest.conform_readings, "reading_message", 1)])
def test_large_tables_are_scanned_few_times(spark, small, job, table, scans):
    plan = physical(job(spark, small))
    assert plan.count(f"{table}.parquet") == scans, plan


def test_payloads_are_read_for_the_page_only(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    scan = [line for line in physical(views.search_readings(spark, small, page_size=5)).splitlines()
            if "sensor_reading.parquet" in line]
    assert "raw_payload" in scan[0] and "GreaterThanOrEqual(reading_at" in scan[0] and "In(reading_id" in scan[0]
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_latest_readings_are_hashed_not_sorted(spark, small):
    from citygauge.plans.reports import latest_readings
    from citygauge.sources.tables import Tables
    plan = physical(latest_readings(Tables(spark, small).sensor_reading))
    assert "HashAggregate" in plan and "Sort" not in plan


def test_written_tables_are_read_by_partition(spark, scratch):
    """An append and an upsert list only the partitions of the new rows."""
    from citygauge.sources.sinks import same_partitions
    rows = spark.sql("select id, date_add(date'2031-01-01', cast(id % 9 as int)) as day from range(90)")
    rows.write.partitionBy("day").parquet(f"{scratch}/t")
    found = same_partitions(spark.read.parquet(f"{scratch}/t"), rows.where("id = 4"), "day")
    assert found.count() == 10 and {f.split("/")[-2] for f in found.inputFiles()} >= {"day=2031-01-05"}
    assert "PartitionFilters: [isnotnull(day" in physical(found)
