"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from revpulse.sources.schemas import DDL, RAW_TABLES, schema_of


class SchemaMismatch(ValueError):
    """A raw table's columns or types differ from its declaration."""


def table_path(location: str, name: str) -> str:
    """Path of one raw table below a folder: ``<location>/<name>.parquet``."""
    return os.path.join(location, f"{name}.parquet")


def _describe(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(name: str, actual: StructType) -> None:
    """Raise ``SchemaMismatch`` naming the table unless names and types match exactly."""
    expected = _describe(schema_of(name))
    found = _describe(actual)
    if expected != found:
        raise SchemaMismatch(f"table {name!r}: expected columns {expected}, found {found}")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns in order, casting any whose type differs."""
    declared = schema_of(name)
    present = set(df.columns)
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"table {name!r}: missing columns {missing}")
    actual = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select(
        [
            F.col(f.name) if actual[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )


def read_source(spark: SparkSession, name: str, location: str, strict: bool = False) -> DataFrame:
    """Scan one raw table stored as Parquet below ``location``.

    The declared columns are selected in order, so Parquet reads only those columns and
    later filters push down into the scan. With ``strict`` a table whose columns or types
    differ from the declaration is rejected instead of cast.
    """
    if name not in DDL:
        raise KeyError(f"unknown source table {name!r}")
    df = spark.read.parquet(table_path(location, name))
    if strict:
        check_schema(name, df.schema)
        return df
    return conform(df, name)


# Stands for quoted empty text while a file is read, because Spark reads that as NULL otherwise.
_EMPTY = "\x00empty"


def load_csv(spark: SparkSession, name: str, path: str, header: bool = True) -> DataFrame:
    """Load a delimited export of a raw table with its declared schema.

    Malformed rows make the read fail instead of being silently turned into NULLs, and so does a
    header whose names or order differ from the declared columns. Quoted text may hold line
    breaks, and quotes written twice. An empty field is NULL, and ``""`` is empty text.
    """
    rows = (
        spark.read.schema(schema_of(name))
        .option("header", header)
        .option("enforceSchema", not header)
        .option("multiLine", True)
        .option("escape", '"')
        .option("emptyValue", _EMPTY)
        .option("maxCharsPerColumn", -1)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .csv(path)
    )
    texts = {f.name for f in rows.schema if f.dataType == StringType()}
    return rows.select(*(F.when(F.col(c) != _EMPTY, F.col(c)).when(F.col(c).isNotNull(), "").alias(c) if c in texts else F.col(c) for c in rows.columns))


class Sources:
    """Lazy access to the raw tables below one folder, each read once per instance.

    ``frames`` may hold other contents for some of them.
    """

    def __init__(self, spark: SparkSession, location: str, strict: bool = False, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self.strict = strict
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, name, self.location, self.strict)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)
