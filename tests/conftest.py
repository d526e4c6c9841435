"""Shared fixtures: one local Spark session and helpers to build small typed tables."""

from __future__ import annotations

import csv
import io
import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revpulse.session import build_session
from revpulse.sources.schemas import schema_of


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", "revpulse-tests", conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="revpulse-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


def _convert(value: str, dtype):
    import datetime as dt
    from decimal import Decimal

    if value == "":
        return None
    name = dtype.typeName()
    if name == "string":
        return value
    if name in ("integer", "long"):
        return int(value)
    if name == "decimal":
        return Decimal(value)
    if name == "double":
        return float(value)
    if name == "boolean":
        return value.strip().lower() == "true"
    if name == "date":
        return dt.date.fromisoformat(value)
    if name.startswith("timestamp"):
        return dt.datetime.fromisoformat(value)
    raise TypeError(name)


def rows_from_csv(text: str, schema: StructType) -> list[tuple]:
    rows = []
    for record in csv.reader(io.StringIO(text.strip())):
        if not record:
            continue
        rows.append(tuple(_convert(v, f.dataType) for v, f in zip(record, schema.fields)))
    return rows


def table(spark: SparkSession, name: str, text: str) -> DataFrame:
    """A raw table with its declared schema from header-less CSV text (empty = NULL)."""
    schema = schema_of(name)
    return spark.createDataFrame(rows_from_csv(text, schema), schema)


def frame(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, StructType.fromDDL(ddl))


def as_dicts(df: DataFrame, order: list[str] | None = None) -> list[dict]:
    rows = [r.asDict() for r in df.collect()]
    if order:
        rows.sort(key=lambda r: tuple("" if r[k] is None else str(r[k]) for k in order))
    return rows
