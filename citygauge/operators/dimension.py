"""The denormalised sensor dimension that every report joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIM_COLUMNS = ["sensor_id", "sensor_code", "is_active", "sensor_type_id", "type_code", "unit", "city_id",
               "city_name", "country_id", "country_code", "country_name"]


def sensor_dim(sensors: DataFrame, types: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """sensor ⋈ sensor_type ⋈ city ⋈ country (inner); inactive sensors kept.

    sensor_type and country are fixed lookup tables, so they are broadcast.
    City grows with the data; the planner broadcasts it only while its measured
    size is below the broadcast threshold.
    """
    return (sensors.select("sensor_id", "sensor_code", "is_active", "sensor_type_id", "city_id")
            .join(F.broadcast(types.select("sensor_type_id", "type_code", "unit")), "sensor_type_id")
            .join(cities.select("city_id", "city_name", "country_id"), "city_id")
            .join(F.broadcast(countries.select("country_id", "country_code", "country_name")), "country_id")
            .select(*DIM_COLUMNS))


def sensor_city_type(sensors: DataFrame, types: DataFrame, cities: DataFrame) -> DataFrame:
    """sensor ⋈ sensor_type ⋈ city (inner), the dimension of reports that do not name countries."""
    return (sensors.select("sensor_id", "sensor_code", "is_active", "sensor_type_id", "city_id")
            .join(F.broadcast(types.select("sensor_type_id", "type_code", "unit")), "sensor_type_id")
            .join(cities.select("city_id", "city_name", "country_id"), "city_id"))
