"""citygauge: city sensor analytics on Spark.

Ingests JSON sensor readings in batches or as a stream, flags anomalies against
each sensor's trailing 24-hour baseline, raises and resolves alerts, keeps hourly
and daily rollups, and answers status, trend, city-health, SLA, hierarchy,
proximity and text-search queries.

Layout:

* ``sources``   - declared schemas, typed table scans, writers (append, keyed
  upsert with partition overwrite, JSON export).
* ``functions`` - column expressions shared by the operators (code
  normalisation, exact decimal means, minute arithmetic, haversine, tokens).
* ``operators`` - DataFrame -> DataFrame building blocks: the sensor
  dimension, the trailing baseline, ingest, alerts, rollups, documents,
  data quality and retention.
* ``plans``     - the reports, views and serving queries composed from them.
* ``streaming`` - Structured Streaming jobs over the same operators.
* ``jobs``      - runnable jobs that read a folder of Parquet tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
