"""Comparisons within the sensor registry, and between it and the relational sensors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygauge.functions.expr import norm_code
from citygauge.operators.proximity import near_pairs
from citygauge.sources.tables import registry_columns


def reconcile_registry(sensors: DataFrame, types: DataFrame, cities: DataFrame, registry: DataFrame) -> DataFrame:
    """Every sensor code on which the relational sensors and the registry documents disagree, by issue.

    Both stores may hold a code several times. Each is reduced to one row per
    code with its count and the distinct values of what is compared, so repeated
    codes never meet row by row. Two sets of values differ if some pair differs:
    unless both hold the same single value.
    """
    relational = (sensors.join(F.broadcast(types.select("sensor_type_id", "type_code")), "sensor_type_id", "left")
                  .join(cities.select("city_id", "city_name"), "city_id", "left")
                  .select(norm_code("sensor_code").alias("code"), F.col("type_code").alias("type"),
                          F.col("is_active").alias("active"), norm_code("city_name").alias("city")))
    documents = registry.select(norm_code("sensor_code").alias("code"), F.col("sensor_type").alias("type"),
                                F.col("is_active").alias("active"), norm_code("city.name").alias("city"))

    def by_code(rows: DataFrame, side: str) -> DataFrame:
        values = [F.collect_set(c).alias(f"{side} {c}") for c in ("type", "active", "city")]
        return rows.groupBy(F.col("code").alias(f"{side} code")).agg(F.count("*").alias(f"{side} count"), *values)

    def differ(what: str) -> Column:
        ours, theirs = F.col(f"sensor {what}"), F.col(f"document {what}")
        both = (F.size(ours) > 0) & (F.size(theirs) > 0)
        return both & (F.size(F.array_union(ours, theirs)) > 1)

    # A null code matches nothing, so documents without one stay apart.
    joined = by_code(relational, "sensor").join(by_code(documents, "document"),
                                                F.col("sensor code") == F.col("document code"), "full")
    counts = {side: F.coalesce(f"{side} count", F.lit(0).cast("long")) for side in ("sensor", "document")}
    issues = {"no_document": counts["document"] == 0, "no_sensor": counts["sensor"] == 0,
              "repeated_sensor": counts["sensor"] > 1, "repeated_document": counts["document"] > 1,
              **{what: differ(what) for what in ("type", "active", "city")}}
    found = F.array_compact(F.array(*[F.when(holds, name) for name, holds in issues.items()]))
    return joined.select(F.coalesce("sensor code", "document code").alias("sensor_code"),
                         F.explode(found).alias("issue"), counts["sensor"].alias("sensor_count"),
                         counts["document"].alias("document_count"))


def neighbouring_sensors(registry: DataFrame, max_meters: float = 1000.0) -> DataFrame:
    """Pairs of active registered sensors at most ``max_meters`` apart, with their distance."""
    places = (registry_columns(registry.where(F.col("is_active") & F.col("sensor_code").isNotNull()))
              .select("sensor_code", "lng", "lat").distinct())
    near = near_pairs(places, "sensor_code", max_meters)
    return (near.groupBy(F.col("sensor_code_a").alias("sensor_a"), F.col("sensor_code_b").alias("sensor_b"))
            .agg((F.min("meters") / 1000).alias("distance_km")))
