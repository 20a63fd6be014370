"""Jobs that share one warehouse folder and run more than once, and extreme input values."""

from __future__ import annotations

from pyspark.sql import functions as F

from citygauge.jobs import ingest, views
from citygauge.operators import baseline
from citygauge.operators import ingest as operators
from citygauge.sources.warehouse import Warehouse
from helpers import dec, frame, ts


def test_repeated_and_mixed_runs(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    warehouse = Warehouse(spark, scratch)

    def state(name):
        return {r[0]: tuple(r) for r in spark.read.parquet(warehouse.path(name)).drop("updated_at").collect()}

    def outcomes():
        return sorted(map(str, ingest.ingest_messages(spark, root, warehouse=scratch).collect()))

    first = outcomes()
    readings, alerts = state("sensor_reading"), state("alert")
    assert outcomes() == first
    assert (state("sensor_reading"), state("alert")) == (readings, alerts)
    stamped = spark.read.parquet(warehouse.path("sensor")).where("updated_at = timestamp'2024-05-01'").count()
    ingest.bulk_ingest_rollup(spark, root, warehouse=scratch)
    assert readings.items() <= state("sensor_reading").items() and alerts.items() <= state("alert").items()
    assert spark.read.parquet(warehouse.path("sensor")).where("updated_at = timestamp'2024-05-01'").count() >= stamped
    before = set(state("alert"))
    exported = {r.alert_id for r in spark.read.parquet(f"{root}/alert.parquet").collect()}
    ingest.resolve_alerts(spark, root, warehouse=scratch)
    assert set(state("alert")) == before | exported


def test_messages_and_bulk_in_turns_change_nothing_twice(spark, data_dir, scratch):
    """A batch that is ingested again keeps its flags and alerts, whatever was ingested in between."""
    root = f"{data_dir}/sf0.001"
    warehouse = Warehouse(spark, scratch)

    def ingested():
        found = [sorted(map(str, job(spark, root, warehouse=scratch).collect()))
                 for job in (ingest.ingest_messages, ingest.bulk_ingest)]
        tables = [sorted(map(str, spark.read.parquet(warehouse.path(name)).collect()))
                  for name in ("sensor_reading", "alert", "dead_letter")]
        return found + tables

    assert ingested() == ingested()
    alerts = {r.alert_id for r in spark.read.parquet(warehouse.path("alert")).collect()}
    assert alerts == {r.reading_id for r in warehouse.readings().where("is_anomaly").collect()}


def test_ten_thousand_largest_readings_of_one_sensor(spark):
    top = "99999999999999.9999"
    times = "timestamp'2031-01-01' + make_interval(0, 0, 0, 0, 0, 0, id * 8)"
    rows = spark.range(10_000).selectExpr(
        "id as reading_id", "1L as sensor_id", f"{times} as reading_at",
        f"cast(case when id = 9999 then -{top} when id = 9998 then {top} - 1 else {top} end as decimal(18,4))"
        " as reading_value")
    found = {r.reading_id: r for r in baseline.flag_anomalies(rows).where("reading_id > 9996").collect()}
    assert [found[n].is_anomaly for n in (9997, 9998, 9999)] == [False, False, True]
    assert (found[9997].baseline_mean, found[9997].baseline_std) == (dec(top), dec("0.0000"))
    assert found[9999].baseline_std == dec("0.0100")
    # Half at either end of the range: the deviation is the largest that a measure can hold.
    halves = rows.withColumn("reading_value", F.expr(f"cast(if(reading_id % 2 = 0, -{top}, {top}) as decimal(18,4))"))
    last = baseline.flag_anomalies(halves.where("reading_id < 9999")).where("reading_id = 9998").first()
    assert (last.baseline_mean, last.baseline_std) == (0, dec(top))


def test_day_spans(spark):
    days = ["2031-01-01", "2031-01-02", "2031-03-01"] + [f"{year}-06-01" for year in range(1900, 1980)]
    rows = spark.createDataFrame([(ts(f"{d} 05:00:00"),) for d in days], "reading_at timestamp")
    spans = baseline.day_spans(rows, before=1)
    assert len(spans) == baseline.MAX_SPANS and baseline.within_days(rows, spans).count() == len(days)
    assert [tuple(map(str, s)) for s in baseline.day_spans(rows.where("reading_at > '2030-01-01'"), before=1)] == [
        ("2030-12-31", "2031-01-02"), ("2031-02-28", "2031-03-01")]
    assert baseline.within_days(rows, []).count() == 0


def test_largest_values_are_scored(spark):
    top = "99999999999999.9999"
    rows = frame(spark, "sensor_reading", [
        {"reading_id": n, "sensor_id": 1, "reading_value": dec(v), "reading_at": ts(f"2031-01-01 0{n}:00:00")}
        for n, v in enumerate((top, "99999999999998.9999", "99999999999997.9999", "1.0000"))])
    found = {r.reading_id: r for r in baseline.flag_anomalies(rows).collect()}
    assert found[3].baseline_mean == dec("99999999999998.9999") and found[3].baseline_std == dec("1.0000")
    assert found[3].is_anomaly and not found[2].is_anomaly


def test_numbers_and_blanks_that_cannot_be_used(spark):
    # Message bodies made up for the test.
    rows = frame(spark, "reading_message", [
        {"message_id": n, "enqueued_at": ts("2031-01-01 00:00:00"), "dequeue_count": 1, "body": body}
        for n, body in enumerate(('{"sensor_code": "A", "value": 1e15}', '{"sensor_code": "\\t", "value": 1}'))])
    assert [(r.message_id, r.reject_reason) for r in operators.decode_messages(rows).collect()] == [
        (0, operators.REASON_MALFORMED)]
    assert spark.range(1).select(operators.blank_body(F.lit("\n\t "))).first()[0]


def test_views_by_name(spark, data_dir):
    for name in views.register_views(spark, f"{data_dir}/sf0.001"):
        assert spark.sql(f"select * from {name} limit 1").count() == 1
