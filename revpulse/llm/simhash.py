"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in few bits have almost equal bit counts in every short segment, so
the Manhattan distance of their segment counts never exceeds the number of differing bits. Each
distinct fingerprint is placed in grids over groups of these counts; fingerprints within the
allowed distance share a cell in at least one grid, because too few bits differ to touch every
group. Inside a cell the bits are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..session import checkpoint_dir
from .common import map_texts
from .components import connected_components

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_EVEN_BITS = 0x5555555555555555
SHARED_GROUPS = 3  # groups of segments that two linked fingerprints have in common
SMALL_CELL = 8  # cells up to this size are compared pair by pair


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a UTF-8 text's word shingles: each bit as in the majority of their hashes.

    Words stand between ASCII white space. A text of fewer words is one shingle; one without
    words has fingerprint 0.
    """
    found = text.translate(_LOWER).split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(shingle)), strict=False) if len(found) >= shingle else [found]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(seed)), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """``fingerprint`` and ``component_id`` for every document; ids are integers.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest id that links lead to, the document's own included. NULL and
    empty texts have fingerprint 0 and are linked like any other. Repeated rows get a row each. A
    NULL id never names a component; such a row gets that of its fingerprint.
    """
    checkpoint_dir(docs.sparkSession)

    def score(texts: list[bytes]) -> list:
        return [np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64)]

    prints = map_texts(docs, id_col, text_col, "fingerprint bigint", score).checkpoint()
    owners = prints.groupBy("fingerprint").agg(F.min(id_col).cast("bigint").alias("owner")).checkpoint()
    components = connected_components(linked_fingerprints(owners, distance))
    groups = owners.join(components, F.col("owner") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "owner").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without near copies of a document with a smaller id."""
    found = near_duplicates(docs, id_col, text_col, **options)
    copies = found.where(F.col("component_id") != F.col(id_col)).select(id_col).distinct()
    return docs.join(copies, id_col, "left_anti").select(docs.columns)


def linked_fingerprints(owners: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between owners of fingerprints, enough to connect all that are near.

    ``owners`` has one row per distinct ``fingerprint`` with its ``owner``. Within a cell each
    near group is linked as a star, so links grow with the fingerprints and not with their pairs.
    """
    print_ = F.col("fingerprint")
    grids = F.array(*(F.xxhash64(F.lit(k), _segment_counts(print_).bitwiseAND(F.lit(_signed(m)))) for k, m in enumerate(grid_masks(distance))))
    cells = (
        owners.where("owner IS NOT NULL")
        .select(F.explode(grids).alias("cell"), "fingerprint", "owner")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the rows of the last cell so far, whose end is not yet seen
        for batch in batches:
            new = np.stack([c.to_numpy() for c in batch.columns])
            if not new.shape[1]:
                continue
            last = int(np.searchsorted(new[0], new[0, -1]))
            if held and (last or held[-1][0, -1] != new[0, 0]):
                yield _links(np.concatenate([*held, new[:, :last]], axis=1), distance)
                held, new = [], new[:, last:]
            elif last:
                yield _links(new[:, :last], distance)
                new = new[:, last:]
            held.append(new)
        if held:
            yield _links(np.concatenate(held, axis=1), distance)

    return cells.mapInArrow(run, "a bigint, b bigint").distinct()


def grid_masks(distance: int) -> list[int]:
    """Bit masks of the grids: every choice of SHARED_GROUPS out of groups of two-bit segments."""
    count = distance + SHARED_GROUPS
    edges = [round(k * 32 / count) * 2 for k in range(count + 1)]
    groups = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(groups, SHARED_GROUPS)]


def _segment_counts(bits: Column) -> Column:
    """The number of set bits of every two-bit segment, written as 00, 01 or 11 in its place.

    In this notation the Manhattan distance of two count vectors is again a count of differing bits.
    """
    even, half = F.lit(_EVEN_BITS), F.shiftrightunsigned(bits, 1)
    return bits.bitwiseOR(half).bitwiseAND(even).bitwiseOR(F.shiftleft(bits.bitwiseAND(half).bitwiseAND(even), 1))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _links(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links within each cell of (cell, fingerprint, owner) columns that are sorted by cell."""
    cell, bits, owner = rows[0], rows[1].view(np.uint64), rows[2]
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(cell))
    found = [np.zeros((2, 0), np.int64)]
    small = ends - starts <= SMALL_CELL
    limit = np.repeat(np.where(small, ends, 0), ends - starts)
    for step in range(1, SMALL_CELL):
        left = np.flatnonzero(np.arange(len(cell)) + step < limit)
        left = left[np.bitwise_count(bits[left] ^ bits[left + step]) <= distance]
        found.append(np.stack([owner[left], owner[left + step]]))
    for start, end in zip(starts[~small].tolist(), ends[~small].tolist(), strict=True):
        found += _stars(bits[start:end], owner[start:end], distance)
    a, b = np.concatenate(found, axis=1)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _stars(bits: np.ndarray, owner: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Links every fingerprint of a large cell to one of its near group.

    Whatever joins a group leaves the rest, so a dense group costs little more than one
    comparison with each member.
    """
    rest = np.arange(len(bits))
    while rest.size:
        root, front, rest = rest[0], rest[:1], rest[1:]
        while front.size and rest.size:
            near = (np.bitwise_count(bits[front[:32], None] ^ bits[rest]) <= distance).any(axis=0)
            new, rest, front = rest[near], rest[~near], front[32:]
            front = np.concatenate([front, new])
            yield np.stack([owner[new], np.full(len(new), owner[root])])
