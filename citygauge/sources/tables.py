"""Typed scans of the Parquet tables.

Every table is read with its declared schema, never an inferred one, so that a
drifting export fails loudly instead of silently changing types. Scans stay
lazy: filters and projections applied later reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.session import apply_settings
from citygauge.sources.schemas import SENSOR_REGISTRY, TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` or a folder ``name``."""
    single = f"{root.rstrip('/')}/{name}.parquet"
    if root.startswith(("/", "file:")) and not os.path.exists(single.removeprefix("file:")):
        return f"{root.rstrip('/')}/{name}"
    return single


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).sensor``.

    Creating one applies the library's session settings (UTC session time).
    """

    def __init__(self, spark: SparkSession, root: str):
        apply_settings(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def read_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load registry documents (JSON lines or Parquet) with the declared nested schema."""
    return spark.read.schema(SENSOR_REGISTRY).format(fmt).load(path)


def registry_columns(registry: DataFrame) -> DataFrame:
    """Flatten registry documents into typed columns, one row per document."""
    coords = F.col("location.coordinates")
    return registry.select(
        "sensor_code", "sensor_type", "description",
        F.col("city.code").alias("city_code"),
        F.col("city.name").alias("city_name"),
        F.col("city.country").alias("country"),
        F.try_element_at(coords, F.lit(1)).alias("lng"),
        F.try_element_at(coords, F.lit(2)).alias("lat"),
        F.col("thresholds.warning").alias("warning"),
        F.col("thresholds.critical").alias("critical"),
        "is_active", "installed_at", "tags",
    )
