"""Runnable jobs: each takes a session and a folder of Parquet tables.

Every job reads the tables it needs from ``root`` (``<name>.parquet`` files or
``<name>`` folders), runs one operator or report over the whole tables and
returns the result DataFrame. Jobs that also write tables put them in a fresh
run folder under the shared checkpoint root (see ``citygauge.session``).
"""

import datetime as dt

# Reporting instant used when a caller gives none: the end of the period that
# the bundled sensor exports cover. Pass as_of explicitly in production.
REPORT_AS_OF = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
