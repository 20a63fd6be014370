"""Places within a radius of each other, and sensors measured against those around them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygauge.functions.expr import EARTH_RADIUS_M, exact_mean, haversine_m


def near_pairs(places: DataFrame, key: str, max_meters: float, same: tuple[str, ...] = ()) -> DataFrame:
    """(``key``_a, ``key``_b, meters, ``same``): places at most ``max_meters`` apart that agree in ``same``.

    ``places`` has ``key``, lng and lat in degrees; places out of range or without
    a coordinate have no pairs. Each pair comes once, the smaller key first.

    Places are put into cubes of space whose side is the longest straight line
    between neighbours. Neighbours therefore lie in the same or in adjoining cubes,
    also across the poles and the 180th meridian, and only those are compared.
    """
    # A little wider, so that rounding loses no pair at the limit.
    side = 2 * EARTH_RADIUS_M * math.sin(min(max_meters / EARTH_RADIUS_M, math.pi) / 2) * (1 + 1e-9) + 0.01
    lng, lat = F.radians("lng"), F.radians("lat")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    valid = places.where(F.col("lng").between(-180, 180) & F.col("lat").between(-90, 90))
    cubes = valid.select(F.col(key).alias(f"{key}_a"), "lng", "lat", *same,
                         *[F.floor(axis * (EARTH_RADIUS_M / side)).alias(name) for name, axis in axes.items()])
    around = cubes.select(F.col(f"{key}_a").alias(f"{key}_b"), F.col("lng").alias("lng_b"),
                          F.col("lat").alias("lat_b"), *same, *axes)
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    return (cubes.join(around, [*axes, *same]).where(F.col(f"{key}_a") < F.col(f"{key}_b"))
            .withColumn("meters", haversine_m(F.col("lng"), F.col("lat"), F.col("lng_b"), F.col("lat_b")))
            .where(F.col("meters") <= max_meters).select(f"{key}_a", f"{key}_b", "meters", *same))


def sensor_places(sensors: DataFrame, *columns: str) -> DataFrame:
    """Sensors with lng and lat as doubles."""
    return sensors.select("sensor_id", *columns, F.col("longitude").cast("double").alias("lng"),
                          F.col("latitude").cast("double").alias("lat"))


def sensor_drift(readings: DataFrame, sensors: DataFrame, max_meters: float = 1000.0) -> DataFrame:
    """How each sensor's daily means move away from those of the same-type sensors around it.

    Readings are reduced to one mean per sensor and UTC date before neighbours
    meet, so no sensor weighs more than its days. Means stay decimal until they
    are subtracted: a level shared by all sensors cancels out exactly. Sensors
    with fewer than two comparable days have no row.
    """
    daily = readings.groupBy("sensor_id", F.to_date("reading_at").alias("day")).agg(
        exact_mean(F.sum("reading_value"), F.count("*"), 10).alias("mean"))
    pairs = near_pairs(sensor_places(sensors, "sensor_type_id"), "sensor_id", max_meters, ("sensor_type_id",))
    neighbours = pairs.select(F.inline(F.array(
        F.struct(F.col("sensor_id_a").alias("sensor_id"), F.col("sensor_id_b").alias("neighbour_id")),
        F.struct(F.col("sensor_id_b").alias("sensor_id"), F.col("sensor_id_a").alias("neighbour_id")))))
    around = (daily.withColumnRenamed("sensor_id", "neighbour_id").join(neighbours, "neighbour_id")
              .groupBy("sensor_id", "day").agg(exact_mean(F.sum("mean"), F.count("*"), 10).alias("around")))
    compared = daily.join(around, ["sensor_id", "day"]).select(
        "sensor_id", F.unix_date("day").alias("day"), (F.col("mean") - F.col("around")).cast("double").alias("difference"))
    return compared.groupBy("sensor_id").agg(
        F.count("*").alias("compared_days"), F.avg("difference").alias("mean_difference"),
        F.regr_slope("difference", "day").alias("drift_per_day")).where("compared_days >= 2")
