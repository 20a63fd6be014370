"""Reference SQL kept beside the queries it describes.

Some queries have a plain-SQL statement of their result (``<query>.sql`` next
to the module that builds them). The SQL reads the tables under their own
names and fixes the reporting instant at 2024-05-01 00:00 UTC, like the jobs'
defaults; it is used to test the DataFrame plans with an independent engine.
"""

from __future__ import annotations

import os

_BASE = os.path.dirname(os.path.abspath(__file__))
_FOLDERS = ("plans", "operators")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query with a reference statement."""
    out = {}
    for folder in _FOLDERS:
        path = os.path.join(_BASE, folder)
        for name in sorted(os.listdir(path)):
            if name.endswith(".sql"):
                with open(os.path.join(path, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return out
