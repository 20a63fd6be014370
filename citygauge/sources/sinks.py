"""Writers: partitioned appends, keyed upserts and JSON exports.

Parquet has no transactions, so every writer is idempotent instead: appends
skip keys already present, and an upsert stages its merged rows before it
replaces only the partitions it touches (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Times in exported JSON: ISO-8601 UTC with microseconds.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"timestampFormat": JSON_TIME_FORMAT, "ignoreNullFields": "true"}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when nothing is written yet."""
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def same_partitions(table: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """The partitions of ``table`` that ``rows`` fall in, found before the scan is planned.

    One value for each partition reaches the driver, as in the table's own file listing.
    """
    return table.where(F.col(column).isin([r[0] for r in rows.select(column).distinct().collect()]))


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose ``keys`` are not yet in the table at ``path``.

    A replayed batch therefore adds nothing twice. Keys must determine the
    partition values, so only the partitions the batch writes are read, and only
    key columns are shuffled.
    """
    spark = df.sparkSession
    if _exists(spark, path):
        present = spark.read.schema(df.schema).parquet(path)
        for column in partition_by or []:
            present = same_partitions(present, df, column)
        df = df.join(present.select(*keys), keys, "left_anti")
    if partition_by:
        # Group rows by partition value before writing (few files per partition);
        # adaptive execution splits partitions that are too large.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def merge_keyed(target: DataFrame, source: DataFrame, keys: list[str], id_col: str | None = None,
                new_id: Column | None = None) -> DataFrame:
    """Rows of ``source`` replace matching rows of ``target``; the rest of both are kept.

    Never deletes. A matched source row keeps the target's ``id_col``; an
    unmatched one takes ``new_id``.
    """
    if id_col is not None:
        ids = target.select(*keys, F.col(id_col).alias("__old_id"))
        source = (source.drop(id_col).join(ids, keys, "left")
                  .withColumn(id_col, F.coalesce(F.col("__old_id"), new_id)).drop("__old_id"))
    untouched = target.join(source.select(*keys), keys, "left_anti")
    return untouched.unionByName(source.select(*target.columns))


def upsert_partitions(spark: SparkSession, source: DataFrame, path: str, keys: list[str], partition_col: str,
                      schema: T.StructType, staging: str, id_col: str | None = None,
                      new_id: Column | None = None) -> DataFrame:
    """Keyed upsert of ``source`` into the table at ``path``, partitioned by ``partition_col``.

    Only partitions that ``source`` touches are read and rewritten, with their
    untouched rows carried over. The merged partitions are staged to
    ``staging`` first, because a job cannot overwrite the files it is reading.
    Returns the staged (merged) rows.
    """
    target = read_or_empty(spark, path, schema)
    merged = merge_keyed(same_partitions(target, source, partition_col), source.select(*schema.fieldNames()), keys, id_col, new_id)
    merged.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    staged = spark.read.schema(schema).parquet(staging)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    return staged


def write_json_documents(df: DataFrame, path: str) -> None:
    """One JSON document per row, null members omitted, times in ISO-8601 UTC."""
    df.select(F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("value")).write.mode("overwrite").text(path)


def write_json_records(records: DataFrame, path: str, column: str = "record") -> None:
    """Write an already serialised JSON column as JSON lines."""
    records.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
