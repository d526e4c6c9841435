"""Named tables in Spark's catalog, one schema per layer.

Every session that shares the catalog can query them as ``schema.name``. New rows are always written
to a table of their own first, so a failed write leaves the old table as it was, and a table may be
computed from itself.

Without a metastore the names last as long as the Spark application. Each application then gets
folders of its own, so that files of an earlier one never stand in the way.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX = "analytics"


def _ensure_schema(spark: SparkSession, schema: str) -> None:
    if not spark.catalog.databaseExists(schema):
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{uuid.uuid4().hex}/{schema}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{folder}'")


def _staged(df: DataFrame, table: str) -> str:
    """Write ``df`` beside ``table``; the name it has until then."""
    _ensure_schema(df.sparkSession, table.split(".")[0])
    name = f"{table}__{uuid.uuid4().hex}"
    df.write.format("parquet").option("compression", "zstd").saveAsTable(name)
    return name


def state_folder(spark: SparkSession, schema: str) -> str:
    """Where jobs that fill the tables of ``schema`` keep their progress, beside them."""
    _ensure_schema(spark, schema)
    return f"{spark.catalog.getDatabase(schema).locationUri}/_progress"


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Make ``df`` the whole content of ``table`` (``schema.name``) and return it as stored."""
    spark = df.sparkSession
    staged = _staged(df, table)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
    return spark.table(table)


def append_rows(df: DataFrame, table: str) -> DataFrame:
    """Add the rows of ``df`` to ``table`` and return all of it."""
    _ensure_schema(df.sparkSession, table.split(".")[0])
    df.write.format("parquet").mode("append").saveAsTable(table)
    return df.sparkSession.table(table)


def replace_parts(df: DataFrame, table: str, by: str, parts: Sequence | None = None) -> None:
    """Make ``df`` the content of the partitions ``parts`` of ``table``, which is partitioned by ``by``.

    Other partitions stay untouched. Parts for which ``df`` has no rows disappear. Without ``parts``
    the table is made anew. Repeating a stopped call completes it.
    """
    spark = df.sparkSession
    columns = [c for c in df.columns if c != by] + [by]
    if parts is None or not spark.catalog.tableExists(table):
        _ensure_schema(spark, table.split(".")[0])
        df.select(columns).hint("rebalance", by).write.format("parquet").mode("overwrite").partitionBy(by).saveAsTable(table)
        return
    staged = _staged(df.where(F.col(by).isin(list(parts))).select(columns).hint("rebalance", by), table)
    # Only this setting limits an overwrite to the partitions written; a session of its own keeps it from others.
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    rows = session.table(staged)
    rows.write.insertInto(table, overwrite=True)
    filled = {r[0] for r in rows.select(by).distinct().collect()}
    for part in set(parts) - filled:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({by} = '{part}')")
    spark.catalog.refreshTable(table)
    spark.sql(f"DROP TABLE {staged}")


def replace_view(spark: SparkSession, view: str, query: str) -> DataFrame:
    """Make ``view`` stand for ``query``, which may only read stored tables and files."""
    _ensure_schema(spark, view.split(".")[0])
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    return spark.table(view)
