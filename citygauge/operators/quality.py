"""Data-quality checks: the relational schema's constraints, re-run over Parquet exports.

Parquet enforces no constraints, so this job reports every violation as a row
(table_name, constraint_name, column_name, row_id), row_id being the row's
first column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygauge.functions.expr import norm_code

# Columns declared NOT NULL, per table; the first column is the primary key.
NOT_NULL = {
    "country": ["country_id", "country_code", "country_name"],
    "city": ["city_id", "city_name", "country_id", "latitude", "longitude", "created_at"],
    "sensor_type": ["sensor_type_id", "type_code", "type_description", "unit"],
    "alert_type": ["alert_type_id", "type_name", "severity"],
    "sensor": ["sensor_id", "sensor_code", "sensor_type_id", "city_id", "is_active", "created_at", "updated_at"],
    "sensor_reading": ["reading_id", "sensor_id", "reading_value", "reading_at", "is_anomaly", "reading_hour"],
    "alert": ["alert_id", "sensor_id", "alert_type_id", "trigger_value", "threshold_value", "alert_raised_at",
              "is_resolved"],
}

# Unique keys, compared ignoring case and trailing spaces for text.
UNIQUE = {
    "country": ["country_code"],
    "sensor_type": ["type_code"],
    "sensor": ["sensor_code"],
    "city": ["city_name", "country_id"],
}

# (table, column, referenced table, referenced column)
FOREIGN_KEYS = [
    ("city", "country_id", "country", "country_id"),
    ("sensor", "sensor_type_id", "sensor_type", "sensor_type_id"),
    ("sensor", "city_id", "city", "city_id"),
    ("sensor_reading", "sensor_id", "sensor", "sensor_id"),
    ("alert", "sensor_id", "sensor", "sensor_id"),
    ("alert", "alert_type_id", "alert_type", "alert_type_id"),
]

# Maximum text lengths in characters.
MAX_LENGTH = {
    ("country", "country_code"): 2,
    ("country", "country_name"): 100,
    ("city", "city_name"): 150,
    ("sensor_type", "type_code"): 50,
    ("sensor_type", "type_description"): 255,
    ("sensor_type", "unit"): 30,
    ("alert_type", "type_name"): 100,
    ("alert_type", "description"): 500,
    ("sensor", "sensor_code"): 50,
    ("sensor", "location_desc"): 255,
    ("alert", "notes"): 1000,
}

SEVERITY_RANGE = (1, 5)


def _key_expr(df: DataFrame, column: str) -> Column:
    col = F.col(column)
    return norm_code(col) if dict(df.dtypes)[column] == "string" else col


def _row_violations(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """Violations that a row of ``table`` shows by itself or through the tables it refers to, from one scan."""
    rows = tables[table]
    checks = [(F.col(c).isNull(), "not_null", c) for c in NOT_NULL[table]]
    checks += [(F.length(c) > limit, "length", c) for (t, c), limit in MAX_LENGTH.items() if t == table]
    if table == "alert_type":
        checks.append((~F.col("severity").between(*SEVERITY_RANGE), "range", "severity"))
    for _, c, other, key in (k for k in FOREIGN_KEYS if k[0] == table):
        known = tables[other].select(F.col(key).alias(f"key of {c}")).distinct()
        rows = rows.join(known, F.col(c) == F.col(f"key of {c}"), "left")
        checks.append((F.col(c).isNotNull() & F.col(f"key of {c}").isNull(), "foreign_key", c))
    found = F.array_compact(F.array(*[
        F.when(broken, F.struct(F.lit(name).alias("constraint_name"), F.lit(c).alias("column_name")))
        for broken, name, c in checks]))
    return rows.select(F.lit(table).alias("table_name"), F.inline(found),
                       F.col(tables[table].columns[0]).cast("bigint").alias("row_id"))


def _repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Values of ``keys`` without nulls that several rows share."""
    return rows.dropna(subset=keys).groupBy(*keys).count().where(F.col("count") > 1).select(*keys)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every constraint violation across the relational tables, once per (table, constraint, column, row).

    A table is scanned once for all checks of single rows and once for repeated
    primary keys, which are their own row ids.
    """
    def violations(rows: DataFrame, table: str, constraint: str, column: str, row_id: str) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint_name"),
                           F.lit(column).alias("column_name"), F.col(row_id).cast("bigint").alias("row_id"))

    parts = []
    for table in NOT_NULL:
        key = tables[table].columns[0]
        parts += [_row_violations(tables, table),
                  violations(_repeated(tables[table], [key]), table, "primary_key", key, key)]
    for table, cols in UNIQUE.items():
        df = tables[table]
        keys = [f"__u{i}" for i in range(len(cols))]
        keyed = df.select("*", *[_key_expr(df, c).alias(k) for c, k in zip(cols, keys, strict=True)])
        parts.append(violations(keyed.join(_repeated(keyed, keys), keys, "left_semi"), table, "unique", cols[0],
                                df.columns[0]))
    return reduce(DataFrame.unionByName, parts).distinct()


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings that repeat an earlier ingest of the same message: same sensor, time, value and payload.

    One row per repeat (every copy but the lowest reading_id), with the id of
    the first copy and the number of copies. Candidates are found on the cheap
    key (sensor, time, value) first; only those rows are grouped by payload too,
    so payload text is shuffled for the few suspected repeats only.
    """
    key = ["sensor_id", "reading_at", "reading_value"]
    candidates = (readings.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
                  .select(*key))
    # Null payloads group together: the key is (payload is null, payload or '').
    suspects = (readings.select("reading_id", *key, "raw_payload").join(candidates, key, "left_semi")
                .withColumn("__no_payload", F.col("raw_payload").isNull())
                .withColumn("__payload", F.coalesce(F.col("raw_payload"), F.lit(""))))
    payload_key = [*key, "__no_payload", "__payload"]
    groups = (suspects.groupBy(*payload_key)
              .agg(F.min("reading_id").alias("first_reading_id"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    return (suspects.join(groups, payload_key)
            .where(F.col("reading_id") != F.col("first_reading_id"))
            .select("reading_id", "sensor_id", "reading_at", "first_reading_id", "copies"))
