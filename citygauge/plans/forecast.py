"""Forecast of hourly means from the hours of the day and of the week before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citygauge.functions.expr import as_timestamp
from citygauge.operators.rollups import hourly_rollup, truncate_hour

SERIES = ["city_id", "sensor_type_id"]

# Means of cells count as a pattern only if they differ this many times as much as chance explains.
CLEAR = 3.0


def _ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def _trust(n: Column, between: Column, within: Column) -> Column:
    """Share of a cell's own mean in its estimate; the rest is the mean of the level above."""
    return _ratio(between * n, between * n + within)


def forecast_hourly(readings: DataFrame, sensors: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """The expected mean of every city and sensor type for each of the ``hours`` hours from ``as_of``'s on.

    A series has a mean level, 24 hours of the day below it and 168 hours of the
    week below those. Each level's own means count as far as they differ by more
    than the scatter of single hours explains (variance components of a nested
    analysis of variance), so a strict pattern is carried on and noise is
    smoothed out. A series without any earlier reading has no row.

    Readings are reduced to at most 168 cells for each series in one pass.
    """
    start = truncate_hour(as_of)
    past = hourly_rollup(readings, sensors, end=start)
    mean = F.col("avg_value").cast("double")
    cells = past.groupBy(*SERIES, F.weekday("snapshot_hour").alias("weekday"), F.hour("snapshot_hour").alias("hour")).agg(
        F.count("*").cast("double").alias("n"), F.avg(mean).alias("mean"), (F.var_pop(mean) * F.count("*")).alias("scatter"))

    # Number, mean and scatter of each level from those of the cells below it.
    for level, keys in (("day", [*SERIES, "hour"]), ("all", SERIES)):
        whole = Window.partitionBy(*keys)
        cells = cells.withColumn(f"{level}_n", F.sum("n").over(whole))
        cells = cells.withColumn(f"{level}_mean", F.sum(F.col("mean") * F.col("n")).over(whole) / F.col(f"{level}_n"))
    series = Window.partitionBy(*SERIES)

    def total(column: Column) -> Column:
        return F.sum(column).over(series)

    n, count, day_n = F.col("n"), F.col("all_n"), F.col("day_n")
    apart = {"week": n * F.pow(F.col("mean") - F.col("day_mean"), 2), "day": n * F.pow(F.col("day_mean") - F.col("all_mean"), 2)}
    cells = (cells.withColumn("week_cells", total(F.lit(1))).withColumn("day_cells", F.size(F.collect_set("hour").over(series)))
             .withColumn("week_scatter", total(F.col("scatter"))).withColumn("week_apart", total(apart["week"]))
             .withColumn("day_apart", total(apart["day"])))

    def components(scatter: Column, apart: Column, cells: Column, parents: Column, overlap: Column) -> tuple[Column, Column]:
        """Variance between the cells of a level and within them; none between if it may be chance."""
        within = _ratio(scatter, count - cells)
        by_chance = (cells - parents) * within
        between = _ratio(apart - by_chance, count - overlap)
        return F.when((count >= 4 * cells) & (apart > CLEAR * by_chance), between).otherwise(0.0), within

    week_between, week_within = components(F.col("week_scatter"), F.col("week_apart"), F.col("week_cells"),
                                           F.col("day_cells"), total(n * n / day_n))
    # Each hour of the day counts once for each of its cells, hence n * day_n.
    day_between, day_within = components(F.col("week_scatter") + F.col("week_apart"), F.col("day_apart"),
                                         F.col("day_cells"), F.lit(1), total(n * day_n) / count)
    cells = cells.select("*", week_between.alias("week_between"), week_within.alias("week_within"),
                         day_between.alias("day_between"), day_within.alias("day_within"))
    day_trust = _trust(day_n, F.col("day_between"), F.col("day_within"))
    cells = cells.withColumn("by_day", F.col("all_mean") + day_trust * (F.col("day_mean") - F.col("all_mean")))
    week_trust = _trust(n, F.col("week_between"), F.col("week_within"))
    by_week = F.col("by_day") + week_trust * (F.col("mean") - F.col("by_day"))

    # At most 168 cells in a row.
    known = cells.groupBy(*SERIES).agg(
        F.first("all_mean").alias("level"),
        F.map_from_entries(F.collect_set(F.struct("hour", "by_day"))).alias("by_day"),
        F.map_from_entries(F.collect_list(F.struct(F.col("weekday") * 24 + F.col("hour"), by_week))).alias("by_week"))
    ahead = F.sequence(as_timestamp(start), as_timestamp(start + dt.timedelta(hours=hours - 1)), F.expr("INTERVAL 1 HOUR"))
    hour = F.hour("forecast_hour")
    return known.withColumn("forecast_hour", F.explode(ahead)).select(
        *SERIES, "forecast_hour", F.coalesce(F.try_element_at("by_week", F.weekday("forecast_hour") * 24 + hour),
                                             F.try_element_at("by_day", hour), "level").alias("predicted_value"))
