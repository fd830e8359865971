"""Reference SQL for the published tables, kept beside the jobs as ``<table>.sql`` files.

Each file states in DuckDB SQL what one job returns, over views named after the source tables
(``listing_feed``, ``sold_feed``, ``mortgage_rates``, ``extract_files``, ``extract_lines``).
The test suite runs both and compares them.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)


def reference_sql() -> dict[str, str]:
    """``{table name: SQL text}`` for every ``.sql`` file beside the jobs."""
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
