"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tripfare-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripfare-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if hasattr(v, "item"):
        return _norm(v.item())
    return (2, v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(records) -> list[tuple]:
    out = []
    for r in records:
        vals = []
        for v in r:
            if hasattr(v, "item") and not isinstance(v, (str, bytes)):
                v = v.item()
            if isinstance(v, int) and not isinstance(v, bool):
                v = int(v)
            vals.append(v)
        out.append(tuple(vals))
    return out


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    """Compare two row lists as bags (or in order), floats to 1e-6 relative."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=lambda r: tuple(_norm(v) for v in r))
        expected = sorted(expected, key=lambda r: tuple(_norm(v) for v in r))
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        for x, y in zip(a, e):
            if isinstance(x, int) and isinstance(y, float):
                x = float(x)
            if isinstance(y, int) and isinstance(x, float):
                y = float(y)
            assert _close(x, y), f"row {i}: {a} != {e}"
