"""SHA-256 digests of long ordered lists, one list for each key."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ordered_sha256(rows: DataFrame, key: str, order: Sequence[str], value: Column, separator: str) -> DataFrame:
    """``key`` and ``sha256``: the digest of the key's values in ``order``, joined by ``separator``.

    A digest has to be fed in order, so one task reads all rows of a key. It reads them as a sorted
    stream and keeps only the digest's state, whatever the length of the list.
    """
    schema = T.StructType([T.StructField(key, rows.schema[key].dataType), T.StructField("sha256", T.StringType())])
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            keys, digests = [], []
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is not None and k == now:
                    state.update(between)
                else:
                    if state is not None:
                        keys.append(now)
                        digests.append(state.hexdigest())
                    now, state = k, hashlib.sha256()
                state.update(v)
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema[0].type), pa.array(digests, pa.string())], schema.names)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], batch.schema[0].type), pa.array([state.hexdigest()])], schema.names)

    values = rows.select(key, *(F.col(c).alias(f"_order{i}") for i, c in enumerate(order)), value.cast("binary").alias("_value"))
    ordered = values.repartition(key).sortWithinPartitions(key, *(f"_order{i}" for i in range(len(order))))
    return ordered.select(key, "_value").mapInArrow(run, schema)
