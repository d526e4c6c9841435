"""Helpers shared by the corpus operators: words, Arrow batches and labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words are runs of ASCII letters and digits and of anything outside ASCII; A-Z become a-z
# and every other ASCII byte a space, so byte positions stay those of the original text.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def fold_words(text: bytes) -> bytes:
    """``text`` in lower case with every separator byte replaced by a space."""
    return text.translate(_WORD_BYTES)


def words(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split()


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A stable fold number from 0 for each row, from the CRC-32 of the key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def text_bytes(column: str) -> Column:
    """The column's text as UTF-8 bytes; NULL counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, fields: str, score: Callable[[list[bytes]], list]
) -> DataFrame:
    """One output row per document: its id and the columns ``fields`` that ``score`` returns.

    ``score`` gets the whole texts of one Arrow batch and returns a sequence per field. Only
    the two named columns are read, so other columns of ``docs`` never clash with the result.
    """
    added = T._parse_datatype_string(fields)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = score(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_pydict(
                {id_col: batch.column(0)} | {f.name: pa.array(v, arrow_type(f.dataType)) for f, v in zip(added, found, strict=True)}
            )

    return docs.select(F.col(id_col), text_bytes(text_col).alias("_text")).mapInArrow(run, schema)


def arrow_type(kind: T.DataType) -> pa.DataType:
    """The Arrow type of the few Spark types that the operators return."""
    if isinstance(kind, T.ArrayType):
        return pa.list_(arrow_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, arrow_type(f.dataType)) for f in kind])
    return {
        "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
        "string": pa.string(), "binary": pa.binary(),
    }[kind.simpleString()]


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", rows: int = 4000
) -> tuple[list[bytes], np.ndarray]:
    """Whole texts and 0/1 labels of at most ``rows`` labelled documents, for fitting a model.

    The rows are those with the smallest hash of their key, so the sample is the same on
    every run. ``rows`` bounds what reaches the driver whatever the size of the tables.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key", "_label")
        .limit(rows)
    )
    found = (
        docs.select(F.col(key).alias("_key"), text_bytes(text).alias("_text"))
        .join(F.broadcast(chosen), "_key")
        .select("_key", "_text", "_label")
        .toArrow()
        .sort_by([("_key", "ascending"), ("_label", "ascending")])
    )
    return found.column("_text").to_pylist(), np.array(found.column("_label").to_pylist(), dtype=np.float32)
