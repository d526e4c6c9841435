"""Removal of passages that an earlier document has word for word, by induced suffix sorting.

A suffix array of a corpus puts equal passages side by side, but sorting every suffix costs many
times the text. As in induced sorting, only sampled suffixes are sorted here, and the order of
those before them follows from theirs. Samples are anchors: the bytes in each stretch of the wanted
length whose hash is the smallest, so equal stretches hold the same anchor wherever they stand.
Anchors that only one document has are dropped first. The rest go, with the text around them, to a
shard by their hash; each shard sorts its suffixes with their common-prefix lengths and extends the
matches leftwards. Shards are independent and of one size, and Spark keeps them on disk until
their turn.

Documents travel in compressed blocks of a few megabytes, so a passage that very many documents share
reaches its shard once a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .common import text_bytes

ANCHOR = 24  # bytes that are hashed to choose anchors; the wanted length must be larger
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 32 << 20  # text for which there is one shard


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50
) -> DataFrame:
    """Per document its byte count, the ``removed`` byte ranges and the ``kept`` bytes.

    A byte is removed if a stretch of ``length`` bytes that covers it also starts in a document with
    a smaller id. Stretches are taken from the input as it is, never across documents. Ids are
    integers. NULL texts are empty; rows with the same id count as one document, so they remove
    nothing from each other; a row without an id comes after all others; an empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    blocks = (
        docs.select(F.col(id_col).cast("bigint").alias("id"), text_bytes(text_col).alias("text"))
        .mapInArrow(_make_blocks, "block bigint, ids array<bigint>, ends array<bigint>, text binary")
        .checkpoint()
    )
    size = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    shards = int(size // SHARD_BYTES) + 1

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            _, hashes = _anchors(block.data, block.ends, length)
            yield from _dealt(block.number, np.unique(hashes), shards)

    def find_shared(shard: pa.Table) -> pa.Table:
        values = [np.frombuffer(v, np.uint32) for v in shard["anchors"].to_pylist()]
        found, counts = np.unique(np.concatenate(values), return_counts=True)
        shared = found[counts > 1]
        kept = [v[np.isin(v, shared, assume_unique=True)].tobytes() for v in values]
        return pa.table({"block": shard["block"], "shard": shard["shard"], "anchors": pa.array(kept, pa.binary())})

    anchors = blocks.mapInArrow(find_anchors, "block bigint, shard int, anchors binary")
    shared = (
        anchors.groupBy("shard").applyInArrow(find_shared, "block bigint, shard int, anchors binary")
        .where(F.length("anchors") > 0)
        .groupBy("block").agg(F.collect_list(F.struct("shard", "anchors")).alias("shared"))
    )

    def find_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield from _suffixes_to_sort(block, length, shards)

    def sort_shard(shard: pa.Table) -> pa.Table:
        return _sort_shard(shard, length)

    ranges = (
        blocks.join(shared, "block", "left").mapInArrow(find_suffixes, "block bigint, shard int, ranges binary, rows binary")
        .groupBy("shard").applyInArrow(sort_shard, "block bigint, ranges binary")
        .groupBy("block").agg(F.collect_list("ranges").alias("ranges"))
    )
    fields = "id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return blocks.join(ranges, "block", "left").mapInArrow(_cut_blocks, fields).withColumnRenamed("id", id_col)


class _Block:
    """Documents of one block: their bytes in a row, and where each begins and ends."""

    def __init__(self, row: dict):
        self.number, self.row = row["block"], row
        self.ids = np.array([np.iinfo(np.int64).max if i is None else i for i in row["ids"]], dtype=np.int64)
        self.ends = np.array(row["ends"], dtype=np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.data = np.frombuffer(zstandard.decompress(row["text"]), dtype=np.uint8)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield _Block(batch.slice(at, 1).to_pylist()[0])


def _make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gathers documents into blocks; one that is larger has a block of its own."""
    number = TaskContext.get().partitionId() << 32
    ids: list = []
    texts: list[bytes] = []
    size = 0

    def block() -> pa.RecordBatch:
        ends = np.cumsum([len(t) for t in texts])
        columns = [[number], [ids], [ends], [zstandard.compress(b"".join(texts), 3)]]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["block", "ids", "ends", "text"])

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py()
            if texts and size + len(text) > BLOCK_BYTES:
                yield block()
                number, ids, texts, size = number + 1, [], [], 0
            ids.append(key)
            texts.append(text)
            size += len(text)
    if texts:
        yield block()


def _anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all stretches of ``length`` bytes within documents."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = _window_hashes(data)
    lowest = _sliding(np.minimum, hashes, length - ANCHOR + 1)
    for end in ends[:-1].tolist():
        lowest[max(0, end - length + 1) : end] = 0  # stretches that reach into the next document
    span = length - ANCHOR
    padded = np.concatenate([np.zeros(span, np.uint64), lowest, np.zeros(span, np.uint64)])
    highest = _sliding(np.maximum, padded, span + 1)
    at = np.flatnonzero((hashes == highest) & (highest > 0))
    return at, hashes[at]


def _window_hashes(data: np.ndarray) -> np.ndarray:
    """A well-mixed hash of the ANCHOR bytes from each position on."""
    base = 0x9E3779B97F4A7C15
    power, width, sums = base, 1, data.astype(np.uint64) + np.uint64(1)
    parts = {1: sums}
    while width * 2 <= ANCHOR:
        sums = sums[:-width] * np.uint64(power) + sums[width:]
        power, width = power * power % (1 << 64), width * 2
        parts[width] = sums
    rest = ANCHOR - width
    total, taken = sums, width
    for part in sorted(parts, reverse=True):
        while rest >= part:
            more = parts[part][taken:]
            total = total[: len(more)] * np.uint64(pow(base, part, 1 << 64)) + more
            taken, rest = taken + part, rest - part
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    total ^= total >> np.uint64(32)
    return total


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of the ``width`` values from each position on."""
    size = 1
    while size * 2 <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)


def _dealt(number: int, hashes: np.ndarray, shards: int) -> Iterator[pa.RecordBatch]:
    """A block's distinct anchors by shard, four bytes each; the shard tells them apart further."""
    shard = _shard_of(hashes, shards)
    order = np.argsort(shard, kind="stable")
    low = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)[order]
    kept, starts = np.unique(shard[order], return_index=True)
    parts = [np.unique(p).tobytes() for p in np.split(low, starts[1:])] if len(kept) else []
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(kept), number)), pa.array(kept, pa.int32()), pa.array(parts, pa.binary())],
        ["block", "shard", "anchors"],
    )


def _suffix_type(length: int) -> np.dtype:
    """A sampled suffix: its text up to ``length`` bytes, then the bytes before it, backwards."""
    reach = length - ANCHOR
    return np.dtype([("text", f"S{length + reach}"), ("left", "u1"), ("right", "u1"), ("id", "i8"), ("at", "i4")])


def _suffixes_to_sort(block: _Block, length: int, shards: int) -> Iterator[pa.RecordBatch]:
    """The block's suffixes at shared anchors, by shard, and the ranges that the block settles itself.

    Of equal suffixes in a block only the one of the smallest id has to be compared with other blocks.
    """
    at, hashes = _anchors(block.data, block.ends, length)
    doc = np.searchsorted(block.ends, at, "right")
    shard = _shard_of(hashes, shards)
    low = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    key = (shard.astype(np.uint64) << np.uint64(32)) | low
    known = [(np.uint64(s["shard"]) << np.uint64(32)) | np.frombuffer(s["anchors"], np.uint32) for s in block.row["shared"] or []]
    _, group, counts = np.unique(key, return_inverse=True, return_counts=True)
    wanted = counts[group] > 1
    if known:
        wanted |= np.isin(key, np.concatenate(known))
    at, doc, shard = at[wanted], doc[wanted], shard[wanted]
    rows = np.zeros(len(at), _suffix_type(length))
    reach = length - ANCHOR
    rows["left"] = np.minimum(reach, at - block.starts[doc])
    rows["right"] = np.minimum(reach, block.ends[doc] - at - ANCHOR)
    rows["id"], rows["at"] = block.ids[doc], at
    text = np.zeros((len(at), length + reach), np.uint8)
    for k in range(length + reach):
        step = k if k < length else length - k - 1
        inside = rows["right"] + ANCHOR > k if k < length else rows["left"] > k - length
        text[inside, k] = block.data[at[inside] + step]
    rows["text"] = text.view(f"S{length + reach}").ravel()
    first, ranges = _first_of_equals(rows, length)
    rows, shard = rows[first], shard[first]
    order = np.argsort(shard, kind="stable")
    kept, starts = np.unique(shard[order], return_index=True)
    parts = [zstandard.compress(p.tobytes(), 1) for p in np.split(rows[order], starts[1:])] if len(kept) else []
    settled = [zstandard.compress(ranges.tobytes(), 1)] if len(ranges) else []
    numbers = np.concatenate([kept, np.full(len(settled), block.number % shards)])
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(numbers), block.number)), pa.array(numbers, pa.int32()),
            pa.array([None] * len(parts) + settled, pa.binary()), pa.array(parts + [None] * len(settled), pa.binary()),
        ],
        ["block", "shard", "ranges", "rows"],
    )


def _first_of_equals(rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of one suffix of each kind, of the smallest id, and the ranges of those of larger ids.

    Equal suffixes have equal text all around the anchor, so a larger id loses all of it.
    """
    order = np.lexsort([rows["id"], rows["text"]]) if len(rows) else np.zeros(0, np.int64)
    rows = rows[order]
    same = (rows["text"][1:] == rows["text"][:-1]) & (rows["left"][1:] == rows["left"][:-1]) & (rows["right"][1:] == rows["right"][:-1])
    head = np.flatnonzero(np.concatenate([[True], ~same]))[: len(rows)]
    lowest = np.repeat(rows["id"][head], np.diff(np.append(head, len(rows))))
    later = rows["id"] > lowest
    ranges = np.stack([rows["at"] - rows["left"], rows["at"] + ANCHOR + rows["right"]], axis=1)[later].astype(np.int32)
    return order[~later] if len(rows) else order, ranges


def _sort_shard(shard: pa.Table, length: int) -> pa.Table:
    """Ranges, by block, whose text stands in a document with a smaller id elsewhere in the shard."""
    blocks, out = [], []
    parts: list[np.ndarray] = []
    for number, ranges, rows in zip(*(shard[c].to_pylist() for c in ("block", "ranges", "rows")), strict=True):
        if ranges is not None:
            blocks.append(number)
            out.append(ranges)
        else:
            parts.append(np.frombuffer(zstandard.decompress(rows), _suffix_type(length)))
            blocks.append(number)
            out.append(None)
    source = np.repeat(np.array([b for b, o in zip(blocks, out, strict=True) if o is None], np.int64), [len(p) for p in parts])
    settled = [(b, o) for b, o in zip(blocks, out, strict=True) if o is not None]
    if parts:
        rows = np.concatenate(parts)
        low, high = _earlier_matches(rows, length)
        found = np.flatnonzero(high > low)
        order = found[np.argsort(source[found], kind="stable")]
        kept, starts = np.unique(source[order], return_index=True)
        pairs = np.stack([low[order], high[order]], axis=1).astype(np.int32)
        if len(kept):
            settled += [(b, zstandard.compress(p.tobytes(), 1)) for b, p in zip(kept.tolist(), np.split(pairs, starts[1:]), strict=True)]
    return pa.table({"block": pa.array([b for b, _ in settled], pa.int64()), "ranges": pa.array([r for _, r in settled], pa.binary())})


def _earlier_matches(rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix the range around its anchor that documents with smaller ids have as well.

    Suffixes are sorted once by the text from the anchor on and once by the text before it. With
    the common-prefix lengths of neighbours, every stretch over an anchor gets its class from the two
    orders: equal on the right for what follows the anchor, and on the left for what precedes it.
    """
    reach = length - ANCHOR
    count = len(rows)
    text = np.ascontiguousarray(rows["text"]).view(np.uint8).reshape(count, length + reach)
    right_order, right_common = _sorted_with_prefixes(text[:, :length])
    left_order, left_common = _sorted_with_prefixes(text[:, length:])
    right, left = np.empty(count, np.int64), np.empty(count, np.int64)
    low, high = np.full(count, np.iinfo(np.int64).max), np.full(count, -1)
    for before in range(reach + 1):
        right[right_order] = np.cumsum(right_common < length - before)
        left[left_order] = np.cumsum(left_common < before)
        whole = np.flatnonzero((rows["left"] >= before) & (rows["right"] >= reach - before))
        kind = right[whole] * (count + 1) + left[whole]
        order = np.argsort(kind, kind="stable")
        heads = np.flatnonzero(np.concatenate([[True], np.diff(kind[order]) != 0]))[: len(order)]
        if not len(heads):
            continue
        ids = rows["id"][whole[order]]
        lowest = np.repeat(np.minimum.reduceat(ids, heads), np.diff(np.append(heads, len(order))))
        hit = whole[order[ids > lowest]]
        start = rows["at"][hit].astype(np.int64) - before
        low[hit] = np.minimum(low[hit], start)
        high[hit] = np.maximum(high[hit], start + length)
    return low, high


def _sorted_with_prefixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows of bytes, and the length of the prefix each shares with the one before it."""
    width = text.shape[1]
    if not width:
        return np.arange(len(text)), np.zeros(len(text), np.int64)
    order = np.argsort(np.ascontiguousarray(text).view(f"S{width}").ravel(), kind="stable")
    common = np.zeros(len(text), np.int64)
    for at in range(1, len(text), 1 << 16):
        here = text[order[at : at + (1 << 16)]] != text[order[at - 1 : at - 1 + (1 << 16)][: len(order[at : at + (1 << 16)])]]
        common[at : at + len(here)] = np.where(here.any(axis=1), here.argmax(axis=1), width)
    if len(common):
        common[0] = -1
    return order, common


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with its removed ranges and the bytes that stay."""
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for block in _blocks(batches):
        change = np.zeros(len(block.data) + 1, np.int32)
        for part in block.row["ranges"] or []:
            pairs = np.frombuffer(zstandard.decompress(part), np.int32).reshape(-1, 2)
            np.add.at(change, pairs[:, 0], 1)
            np.add.at(change, pairs[:, 1], -1)
        removed = np.cumsum(change[:-1]) > 0
        out_spans, out_kept = [], []
        for start, end in zip(block.starts.tolist(), block.ends.tolist(), strict=True):
            own = np.concatenate([[False], removed[start:end], [False]])
            edges = np.flatnonzero(own[1:] != own[:-1]).tolist()
            out_spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
            out_kept.append(block.data[start:end][~removed[start:end]].tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(block.row["ids"], pa.int64()), pa.array(block.ends - block.starts, pa.int64()),
                pa.array(out_spans, spans), pa.array(out_kept, pa.binary()),
            ],
            ["id", "n_bytes", "removed", "kept"],
        )
