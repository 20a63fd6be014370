"""Analytical reports over readings, alerts and the sensor dimension.

Pattern used throughout: filter the fact table on time (pushed into the Parquet
scan), aggregate per sensor first (partial aggregation runs map-side, so the hot
sensor collapses to a few rows before any shuffle), then join the small
aggregate to the dimension and roll up by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citygauge.functions.expr import (exact_mean, minutes_crossed, norm_code, pct, since, trim_name)
from citygauge.operators.dimension import sensor_city_type
from citygauge.operators.windows import sequence_blocks

# English day names in dayofweek order (1 = Sunday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _per_sensor(readings: DataFrame, cutoff) -> DataFrame:
    """Count, sum and anomaly count of the readings at or after ``cutoff``, per sensor."""
    return (readings.where(F.col("reading_at") >= cutoff)
            .groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("reading_value").alias("total"),
                 F.count_if("is_anomaly").alias("anomalies")))


def top_anomalous_sensors(readings: DataFrame, sensors: DataFrame, types: DataFrame, cities: DataFrame,
                          as_of, days: int = 7, n: int = 3) -> DataFrame:
    """Per city name, the sensors with the highest anomaly rate, keeping dense ranks 1..n.

    The rate is ranked after rounding to 2 places, so ties can return more than
    n rows. Same-named cities merge, as the report groups by name.
    """
    per_sensor = _per_sensor(readings, since(as_of, days=days))
    dim = sensor_city_type(sensors, types, cities)
    grouped = (per_sensor.join(dim, "sensor_id")
               .groupBy(trim_name("city_name").alias("city_name"),
                        norm_code("sensor_code").alias("sensor_code"),
                        F.col("type_code").alias("sensor_type"))
               .agg(F.sum("n").alias("total_readings"), F.sum("anomalies").alias("anomaly_count")))
    rate = pct(F.col("anomaly_count"), F.col("total_readings"), 2).cast(T.DecimalType(5, 2))
    ranked = (grouped.withColumn("anomaly_rate_pct", rate)
              .withColumn("city_rank", F.dense_rank().over(
                  Window.partitionBy("city_name").orderBy(F.col("anomaly_rate_pct").desc()))))
    return (ranked.where(F.col("city_rank") <= n)
            .select("city_name", "sensor_code", "sensor_type", "total_readings", "anomaly_count",
                    "anomaly_rate_pct", "city_rank")
            .orderBy("city_name", "city_rank", "sensor_code", "sensor_type"))


def traffic_heatmap(readings: DataFrame, sensors: DataFrame, types: DataFrame, cities: DataFrame,
                    as_of, days: int = 30) -> DataFrame:
    """Mean and peak traffic per UTC weekday, hour of day and city name, with the period of day."""
    traffic = sensor_city_type(sensors, types, cities).where(F.col("type_code") == "TRAFFIC")
    per_sensor = (readings.where(F.col("reading_at") >= since(as_of, days=days))
                  .groupBy("sensor_id",
                           F.dayofweek("reading_at").alias("day_num"),
                           F.hour("reading_at").alias("hour_of_day"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("reading_value").alias("total"),
                       F.max("reading_value").alias("peak")))
    grouped = (per_sensor.join(traffic, "sensor_id")
               .groupBy("day_num", "hour_of_day", trim_name("city_name").alias("city_name"))
               .agg(F.sum("n").alias("sample_count"), F.sum("total").alias("total"),
                    F.max("peak").alias("peak")))
    hour = F.col("hour_of_day")
    period = (F.when(hour.between(6, 9), "MORNING_PEAK")
              .when(hour.between(16, 19), "EVENING_PEAK")
              .when((hour >= 22) | (hour <= 5), "OFF_PEAK")
              .otherwise("SHOULDER"))
    day_names = F.array(*[F.lit(d) for d in DAY_NAMES])
    return (grouped.select(
        F.element_at(day_names, F.col("day_num")).alias("day_of_week"),
        F.col("day_num").cast("int").alias("day_num"),
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        "city_name",
        exact_mean(F.col("total"), F.col("sample_count"), 0).cast(T.DecimalType(18, 0)).alias("avg_traffic"),
        F.round(F.col("peak"), 0).cast(T.DecimalType(18, 0)).alias("peak_traffic"),
        "sample_count",
        period.alias("period_type"))
        .orderBy("day_num", "hour_of_day", "city_name"))


def reading_context(readings: DataFrame, sensors: DataFrame, types: DataFrame, cities: DataFrame,
                    as_of, hours: int = 24, block_rows: int = 100_000) -> DataFrame:
    """Each recent reading with its neighbours, rolling statistics, trend and z-score.

    The time filter runs first, so the frames see only recent rows. Rows are
    numbered per sensor and evaluated in blocks of ``block_rows`` with halo
    rows (47 before, 1 after), so the busiest sensor is spread over many
    tasks; the cumulative mean comes from running totals.
    """
    dim = sensor_city_type(sensors, types, cities)
    recent = (readings.where(F.col("reading_at") >= since(as_of, hours=hours))
              .select("reading_id", "sensor_id", "reading_at", "reading_value", "is_anomaly")
              .join(dim.select("sensor_id", "sensor_code", "city_name", F.col("type_code").alias("sensor_type")),
                    "sensor_id"))
    blocked = sequence_blocks(recent, "sensor_id", "reading_at", "reading_id", "reading_value", block_rows)
    ordered = Window.partitionBy("sensor_id", "__block").orderBy("__pos")
    value = F.col("reading_value")
    last3 = ordered.rowsBetween(-2, 0)
    with_frames = blocked.select(
        "*",
        F.lag(value, 1).over(ordered).alias("prev_reading"),
        F.lag(value, 2).over(ordered).alias("prev2_reading"),
        F.lead(value, 1).over(ordered).alias("next_reading"),
        exact_mean(F.sum(value).over(last3), F.count(value).over(last3), 6).alias("rolling3_avg"),
        exact_mean(F.col("__cum_s"), F.col("__cum_n"), 6).alias("cumulative_avg"),
        F.stddev_samp(value).over(ordered.rowsBetween(-47, 0)).alias("rolling48_std"),
    ).where(~F.col("__halo"))
    prev = F.col("prev_reading")
    std = F.col("rolling48_std")
    z = F.round((value - F.col("rolling3_avg")).cast("double") / std, 3)
    return with_frames.select(
        "reading_id", "sensor_code", "city_name", "sensor_type", "reading_at", "reading_value", "is_anomaly",
        "prev_reading", "prev2_reading", "next_reading", "rolling3_avg", "cumulative_avg", "rolling48_std",
        (value - F.col("cumulative_avg")).cast(T.DecimalType(38, 6)).alias("deviation_from_baseline"),
        F.when(value > prev, "RISING").when(value < prev, "FALLING").otherwise("STABLE").alias("trend_direction"),
        F.when(std.isNull() | (std == 0), F.lit(0.0)).otherwise(z).alias("z_score"),
    )


def city_type_rollup(readings: DataFrame, sensors: DataFrame, types: DataFrame, cities: DataFrame,
                     as_of, days: int = 7) -> DataFrame:
    """Sensors, readings, mean and anomaly rate by city name and type, with city subtotals and a grand total.

    ROLLUP(city, type) has no per-type subtotal level. Readings are first
    reduced to one row per sensor, so the rollup's Expand copies few rows and
    counting sensor rows counts distinct sensors.
    """
    per_sensor = _per_sensor(readings, since(as_of, days=days))
    dim = sensor_city_type(sensors, types, cities)
    rows = per_sensor.join(dim, "sensor_id").select(
        trim_name("city_name").alias("city"), F.col("type_code").alias("type"), "n", "total", "anomalies")
    rolled = (rows.rollup("city", "type")
              .agg(F.count(F.lit(1)).alias("sensor_count"), F.sum("n").alias("reading_count"),
                   F.sum("total").alias("total"), F.sum("anomalies").alias("total_anomalies"),
                   F.grouping("city").alias("g_city"), F.grouping("type").alias("g_type")))
    row_type = (F.when(F.col("g_city") == 1, "GRAND_TOTAL")
                .when(F.col("g_type") == 1, "CITY_SUBTOTAL").otherwise("DETAIL"))
    return (rolled.select(
        F.when(F.col("g_city") == 1, F.lit("ALL CITIES")).otherwise(F.col("city")).alias("city_name"),
        F.when(F.col("g_type") == 1, F.lit("ALL TYPES")).otherwise(F.col("type")).alias("sensor_type"),
        F.col("sensor_count").cast("bigint").alias("sensor_count"),
        F.col("reading_count").cast("bigint").alias("reading_count"),
        exact_mean(F.col("total"), F.col("reading_count"), 2).alias("avg_reading"),
        F.col("total_anomalies").cast("bigint").alias("total_anomalies"),
        pct(F.col("total_anomalies"), F.col("reading_count"), 2).alias("anomaly_rate_pct"),
        row_type.alias("row_type"), "g_city", "g_type", F.col("city").alias("_city"), F.col("type").alias("_type"))
        .orderBy("g_city", "_city", "g_type", "_type")
        .drop("g_city", "g_type", "_city", "_type"))


def alert_sla_report(alerts: DataFrame, alert_types: DataFrame, sensors: DataFrame, cities: DataFrame,
                     as_of, days: int = 30) -> DataFrame:
    """Alert counts, resolution buckets, mean minutes and SLA compliance per city, alert type and severity."""
    recent = alerts.where(F.col("alert_raised_at") >= since(as_of, days=days))
    joined = (recent
              .join(F.broadcast(alert_types.select("alert_type_id", "type_name", "severity")), "alert_type_id")
              .join(sensors.select("sensor_id", "sensor_code", "city_id"), "sensor_id")
              .join(cities.select("city_id", "city_name"), "city_id"))
    minutes = minutes_crossed(F.col("alert_raised_at"), F.col("alert_resolved_at"))
    resolved = F.col("is_resolved")
    timed = resolved & minutes.isNotNull()
    severe = resolved & (F.col("severity") >= 3)
    grouped = (joined.groupBy(trim_name("city_name").alias("city_name"), F.col("type_name").alias("alert_type"),
                              "severity")
               .agg(F.count(F.lit(1)).alias("total_alerts"),
                    F.count_if(resolved).alias("resolved_alerts"),
                    F.count_if(~resolved).alias("open_alerts"),
                    F.count_if(timed & (minutes <= 30)).alias("resolved_under_30"),
                    F.count_if(timed & minutes.between(31, 120)).alias("resolved_31_to_120"),
                    F.count_if(timed & (minutes > 120)).alias("resolved_over_120"),
                    F.sum(F.when(timed, minutes)).alias("minutes_total"),
                    F.count_if(timed).alias("minutes_n"),
                    F.count_if(severe & (minutes <= 30)).alias("sla_met"),
                    F.count_if(severe).alias("sla_base"),
                    F.array_join(F.array_sort(F.collect_set(norm_code("sensor_code"))), ", ")
                    .alias("involved_sensors")))
    return (grouped.select(
        "city_name", "alert_type", "severity", "total_alerts", "resolved_alerts", "open_alerts",
        "resolved_under_30", "resolved_31_to_120", "resolved_over_120",
        exact_mean(F.col("minutes_total").cast(T.DecimalType(38, 0)), F.col("minutes_n"), 1).cast("double")
        .alias("avg_resolution_minutes"),
        pct(F.col("sla_met"), F.col("sla_base"), 1).cast("double").alias("sla_compliance_pct"),
        "involved_sensors")
        .orderBy(F.col("severity").desc(), F.col("total_alerts").desc(), "city_name", "alert_type"))


def sensor_hierarchy(countries: DataFrame, cities: DataFrame, sensors: DataFrame, types: DataFrame) -> DataFrame:
    """The country > city > type > sensor tree as indented rows with depth and path.

    Names are used as stored; inactive sensors give type rows but no leaves.
    """
    sep = F.lit(" > ")

    def node(depth: int, name: str):
        return F.concat(F.lit("  " * depth), F.col(name)).alias("tree_node")

    country_rows = countries.select(node(0, "country_name"), F.lit(0).alias("depth"),
                                    F.col("country_name").alias("path"))
    city_country = cities.select("city_id", "city_name", "country_id").join(
        F.broadcast(countries.select("country_id", "country_name")), "country_id")
    city_rows = city_country.select(node(1, "city_name"), F.lit(1).alias("depth"),
                                    F.concat("country_name", sep, "city_name").alias("path"))
    sensor_rows = (sensors.select("sensor_id", "sensor_code", "sensor_type_id", "city_id", "is_active")
                   .join(city_country, "city_id")
                   .join(F.broadcast(types.select("sensor_type_id", "type_code")), "sensor_type_id"))
    type_rows = (sensor_rows.select("country_name", "city_name", "type_code").distinct()
                 .select(node(2, "type_code"), F.lit(2).alias("depth"),
                         F.concat("country_name", sep, "city_name", sep, "type_code").alias("path")))
    leaf_rows = (sensor_rows.where(F.col("is_active"))
                 .select(node(3, "sensor_code"), F.lit(3).alias("depth"),
                         F.concat("country_name", sep, "city_name", sep, "type_code", sep, "sensor_code")
                         .alias("path")))
    return (country_rows.unionByName(city_rows).unionByName(type_rows).unionByName(leaf_rows)
            .orderBy("path", "depth"))


def latest_readings(readings: DataFrame, *within: str) -> DataFrame:
    """Each sensor's latest reading: greatest reading_at, ties to the greatest reading_id.

    With columns ``within``, the latest for each of their values. Time and id are
    packed into one number, so this is a hash aggregate with a map-side step: a
    sensor with billions of readings is neither sorted nor gathered in one task.
    """
    digits = F.lit(str(10**19)).cast(T.DecimalType(20, 0))
    place = (F.unix_micros("reading_at").cast(T.DecimalType(18, 0)) * digits + F.col("reading_id")).cast(
        T.DecimalType(38, 0))
    figures = [F.max_by(c, place).alias(c) for c in ("reading_id", "reading_value", "is_anomaly")]
    return (readings.groupBy("sensor_id", *within).agg(F.max("reading_at").alias("reading_at"), *figures)
            .select("sensor_id", *within, "reading_id", "reading_value", "reading_at", "is_anomaly"))


def city_documents(cities: DataFrame, sensors: DataFrame, types: DataFrame, readings: DataFrame) -> DataFrame:
    """One nested document per city: its active sensors, sorted by id, each with its latest reading."""
    latest = latest_readings(readings).select(
        "sensor_id", F.struct("reading_value", "reading_at", "is_anomaly").alias("latest_reading"))
    members = (sensors.where(F.col("is_active"))
               .select("sensor_id", "sensor_code", "sensor_type_id", "city_id")
               .join(F.broadcast(types.select("sensor_type_id", F.col("type_code").alias("sensor_type"))),
                     "sensor_type_id")
               .join(latest, "sensor_id", "left"))
    per_city = members.groupBy("city_id").agg(
        F.array_sort(F.collect_list(F.struct("sensor_id", "sensor_code", "sensor_type", "latest_reading")))
        .alias("sensors"))
    return cities.select("city_id", "city_name").join(per_city, "city_id", "left")
