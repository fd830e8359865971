"""Shared fixtures: one local Spark session and the folder holding the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="hearth-tests-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


def normalise(value):
    """Comparable form of one cell: floats rounded to 9 significant digits, intervals in seconds."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if hasattr(value, "total_seconds"):
        return value.total_seconds()
    if isinstance(value, bool):
        return value
    return value


def rows_as_multiset(rows, columns):
    out = []
    for r in rows:
        out.append(tuple(normalise(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
