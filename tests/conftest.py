"""Shared fixtures: one local Spark session, the test tables, a DuckDB view set."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest

from imagelake.session import build_session

TABLES = ("image_files", "image_embeddings", "embedding_changes", "search_requests",
          "image_labels", "index_centroids")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = str(tmp_path_factory.mktemp("checkpoint"))
    session = build_session("local[8]", app_name="imagelake-tests", shuffle_partitions=8,
                            checkpoint_dir=ckpt,
                            extra={"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("wh")),
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return data_dir("sf0.01")


def duck_views(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(tables_dir):
    con = duck_views(tables_dir)
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    con = duck_views(odd_dir)
    yield con
    con.close()


def normalise(value, places: int = 6):
    """A comparable form: floats rounded, arrays as tuples, bytes as hex,
    times as naive UTC."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v, places) for v in value)
    return value


def as_rows(rows, places: int = 6) -> list:
    out = [tuple(normalise(v, places) for v in r) for r in rows]
    return sorted(out, key=repr)
