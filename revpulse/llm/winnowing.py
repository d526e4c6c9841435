"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every run of ``NOISE`` characters of a text is hashed. Of each ``GUARANTEE - NOISE + 1`` hashes in a
row the smallest is kept, the rightmost one at ties, with its position. Two texts that share a passage
of ``GUARANTEE`` characters therefore share a kept hash, and texts that share no run of ``NOISE``
characters share none. A text shorter than a run is hashed as a whole; an empty text keeps nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import arrow_type, text_bytes

NOISE = 16
GUARANTEE = 24
_BASE = 0x9E3779B97F4A7C15


def winnow(text: bytes, noise: int = NOISE, guarantee: int = GUARANTEE) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of a UTF-8 text and the characters at which their runs start, in text order."""
    chars = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), "<u4").astype(np.uint64)
    if not len(chars):
        return chars, np.zeros(0, np.int64)
    hashes = _run_hashes(chars, min(noise, len(chars)))
    chosen = _smallest(hashes, min(guarantee - noise + 1, len(hashes)))
    positions = chosen[np.diff(chosen, prepend=-1) > 0]
    return hashes[positions], positions


def _smallest(hashes: np.ndarray, window: int) -> np.ndarray:
    """Position of the smallest hash of each window, the rightmost at ties.

    Two windows that overlap or touch give that of the window over both, so widths double.
    """
    least, at, width = hashes, np.arange(len(hashes)), 1
    while width < window:
        step = min(width, window - width)
        right = least[step:] <= least[:-step]
        at = np.where(right, at[step:], at[:-step])
        least = np.where(right, least[step:], least[:-step])
        width += step
    return at


def _run_hashes(chars: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit hash for each run of ``length`` characters.

    The hash is a polynomial of the characters. Those of two neighbouring runs give the one of the
    run that joins them, so any length is put together from runs of 1, 2, 4, ... characters.
    """
    done, done_length = None, 0
    part, part_length, factor = chars + np.uint64(1), 1, _BASE
    while True:
        if length & part_length:
            if done is None:
                done = part
            else:
                n = len(chars) - done_length - part_length + 1
                done = done[:n] * np.uint64(factor) + part[done_length : done_length + n]
            done_length += part_length
        if done_length == length:
            break
        n = len(part) - part_length
        part = part[:n] * np.uint64(factor) + part[part_length:]
        part_length, factor = 2 * part_length, factor * factor % 2**64
    # High bits depend on all characters only after mixing, and the smallest hash is chosen by them.
    mixed = (done ^ (done >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct hashes of two fingerprints that both have; 1 for two empty ones."""
    a, b = set(a.tolist()), set(b.tolist())
    return len(a & b) / len(a | b) if a or b else 1.0


def digest(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A short name of a whole fingerprint; equal fingerprints have equal names."""
    return hashlib.sha256(hashes.astype("<u8").tobytes() + positions.astype("<i8").tobytes()).hexdigest()


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and its ``fingerprint``: an array of ``hash`` and ``position``.

    NULL counts as empty text, repeated rows are kept, and no other column is read.
    """
    kind = T.ArrayType(T.StructType().add("hash", "long").add("position", "long"))
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)]).add("fingerprint", kind)
    values = arrow_type(schema["fingerprint"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                hashes, positions = winnow(text)
                found.append([{"hash": h, "position": p} for h, p in zip(hashes.view(np.int64).tolist(), positions.tolist())])
            yield pa.RecordBatch.from_pydict({id_col: batch.column(0), "fingerprint": pa.array(found, values)})

    return docs.select(F.col(id_col), text_bytes(text_col).alias("_text")).mapInArrow(run, schema)


def compare_versions(docs: DataFrame, text_col: str, others: Sequence[str], id_col: str = "doc_id") -> DataFrame:
    """How like each document's text its other versions are, by their fingerprints.

    ``others`` names text columns of the same row. The result has the id, ``fingerprint`` (the
    digest of that of ``text_col``), and for each other column ``x`` its digest ``x_fingerprint``
    and ``x_likeness`` from 0 to 1. NULL counts as empty text; two empty texts are alike.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)]).add("fingerprint", "string")
    for other in others:
        schema = schema.add(f"{other}_fingerprint", "string").add(f"{other}_likeness", "double")
    fields = schema.fields[1:]

    def compare(texts: tuple[bytes, ...]) -> tuple:
        first = winnow(texts[0])
        row = [digest(*first)]
        for text in texts[1:]:
            other = winnow(text)
            row += [digest(*other), likeness(first[0], other[0])]
        return tuple(row)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(*(column.to_pylist() for column in batch.columns[1:]))
            found = list(zip(*map(compare, texts))) or [[] for _ in fields]
            columns = [pa.array(values, arrow_type(f.dataType)) for f, values in zip(fields, found)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.names)

    texts = [text_bytes(name).alias(f"_text{i}") for i, name in enumerate((text_col, *others))]
    return docs.select(F.col(id_col), *texts).mapInArrow(run, schema)
