"""Packing tokenised documents into training sequences of a fixed length.

Harmonic packing (Lee and Lee, 1985): a piece of between 1/(k+1) and 1/k of a sequence belongs
to class k, and k such pieces share a sequence. Which sequence a piece goes to depends on its
class alone, so every worker packs what it reads, in one pass, without seeing the others' pieces
and without a shuffle. Long documents are cut first into whole sequences, halves, quarters and
eighths, which fill their classes exactly; only the short rest leaves a little padding.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .common import arrow_type, text_bytes

# The split pattern of the public byte-level BPE vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_FIELDS = (
    "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def default_vocabulary() -> str:
    """The rank file of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content; the end-of-text marker in a text is one id."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={"<|endoftext|>": len(table)})


def cut_lengths(tokens: int, capacity: int = 1024) -> list[int]:
    """Piece lengths of a document: whole sequences, then a half, a quarter, an eighth, the rest."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    for part in (capacity // 2, capacity // 4, capacity // 8):
        if part and rest >= part:
            pieces.append(part)
            rest -= part
    return pieces + [rest] * (rest > 0)


class HarmonicPacker:
    """Assigns pieces to sequences; holds at most one open sequence for each class."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple[int, object]]] = {}

    def add(self, length: int, piece: object) -> Iterator[tuple[object, int, int]]:
        """Yields (piece, sequence, offset) for a sequence that this piece completes."""
        kind = self.capacity // length
        waiting = self.open.setdefault(kind, [])
        waiting.append((length, piece))
        if len(waiting) == kind:
            yield from self._close(self.open.pop(kind))

    def finish(self) -> Iterator[tuple[object, int, int]]:
        """Packs what is left of all classes together, each piece where it first fits."""
        rest = sorted((x for waiting in self.open.values() for x in waiting), key=lambda x: -x[0])
        self.open = {}
        bins: list[list] = []
        for length, piece in rest:
            for b in bins:
                if b[0] + length <= self.capacity:
                    b[0] += length
                    b[1].append((length, piece))
                    break
            else:
                bins.append([length, [(length, piece)]])
        for _, pieces in bins:
            yield from self._close(pieces)

    def _close(self, pieces: list[tuple[int, object]]) -> Iterator[tuple[object, int, int]]:
        at = 0
        for length, piece in pieces:
            yield piece, self.next_id, at
            at += length
        self.next_id += 1


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Each document's token ids end with ``end_id``, so NULL and empty texts are that one id.
    ``start`` counts the document's ids before the piece, ``offset`` the ids before it in its
    sequence; ``ids_crc32`` is a checksum of its ids as little-endian 32-bit numbers.
    ``with_ids`` adds them as ``input_ids``. Sequences are to be padded to ``capacity``. Repeated
    rows are packed each; an empty table gives no rows. A task that is run again packs its own
    documents anew and touches no other task's sequences.
    """
    with open(vocabulary or default_vocabulary(), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = T._parse_datatype_string(PIECE_FIELDS + (", input_ids array<int>" if with_ids else "")).fields
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *fields])
    types = [arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 32)
        ready: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*ready, strict=True))
            ready.clear()
            arrays = [pa.array(columns[0], id_type), *(pa.array(c, t) for c, t in zip(columns[1:], types, strict=True))]
            return pa.RecordBatch.from_arrays(arrays, names=schema.names)

        def place(found: Iterator[tuple[tuple, int, int]]) -> None:
            for (key, start, length, crc, total, ids), sequence, offset in found:
                ready.append((key, start, length, crc, total, sequence, offset, *([ids] if with_ids else [])))

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = encoding.encode(text.decode("utf-8", "replace"), allowed_special="all")
                ids = np.array([*found, end_id], dtype="<u4")
                start = 0
                for length in cut_lengths(len(ids), capacity):
                    own = ids[start : start + length]
                    piece = (key, start, length, zlib.crc32(own), len(ids), own if with_ids else None)
                    place(packer.add(length, piece))
                    start += length
                if len(ready) > 5000:
                    yield flush()
        place(packer.finish())
        if ready:
            yield flush()

    return docs.select(id_col, text_bytes(text_col).alias("_text")).mapInArrow(run, schema)
