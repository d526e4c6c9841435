"""Benchmark passages in training documents, found with one Aho-Corasick automaton.

Test items are cut into windows of consecutive words. All windows go into one automaton,
which reads each document once, whatever their number; word offsets lead back to the bytes of
the original text. Texts are compared by their lower-cased words, so case, punctuation and
line breaks don't hide a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import fold_words, text_bytes, words

FIELDS = (
    "n_words bigint, n_hit bigint, items array<string>, passages array<struct<first_byte: bigint, end_byte: bigint>>"
)


class BenchmarkIndex:
    """The windows of a set of test items, ready to be looked for."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = 10):
        phrases: dict[bytes, tuple[int, set[str]]] = {}
        for item, text in items:
            found = words(text)
            size = min(window, len(found))
            for at in range(len(found) - size + 1 if size else 0):
                phrase = b" " + b" ".join(found[at : at + size]) + b" "
                phrases.setdefault(phrase, (size, set()))[1].add(item)
        self.phrases = [(phrase, size, frozenset(ids)) for phrase, (size, ids) in phrases.items()]
        self._automaton = None

    def __getstate__(self) -> dict:
        return {"phrases": self.phrases, "_automaton": None}  # each worker builds its own automaton once

    def scan(self, text: bytes) -> tuple[int, int, list[str], list[tuple[int, int]]]:
        """Word count, words inside any window, the items hit, and the hit byte ranges of ``text``."""
        folded = fold_words(text)
        found = folded.split()
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for k, (phrase, _, _) in enumerate(self.phrases):
                self._automaton.add_word(phrase.decode("latin-1"), k)
            self._automaton.make_automaton()
        if not found or not self.phrases:
            return len(found), 0, [], []
        line = b" " + b" ".join(found) + b" "
        matches = list(self._automaton.iter(line.decode("latin-1")))
        if not matches:
            return len(found), 0, [], []
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        after = np.searchsorted(gaps, [end for end, _ in matches])  # word after each match
        cover, items = np.zeros(len(found) + 1, np.int64), set()
        for end, (_, k) in zip(after.tolist(), matches, strict=True):
            _, size, ids = self.phrases[k]
            cover[end - size] += 1
            cover[end] -= 1
            items |= ids
        hit = np.concatenate([[False], np.cumsum(cover[:-1]) > 0, [False]])
        firsts, ends = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
        inside = np.concatenate([[False], np.frombuffer(folded, np.uint8) != 32, [False]])
        starts, stops = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        spans = list(zip(starts[firsts].tolist(), stops[ends - 1].tolist(), strict=True))
        return len(found), int(hit.sum()), sorted(items), spans


def benchmark_indexes(
    benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 10, block_bytes: int = 1 << 25
) -> list[BenchmarkIndex]:
    """The automaton of a benchmark; several if its text has more than ``block_bytes``.

    Test sets are small, so there is one as a rule. A larger one is read in blocks of items,
    each small enough for the driver and the workers, and no item is left out. Items without
    words match nothing; a NULL id is reported as an empty string.
    """
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), text_bytes(text_col).alias("t"))
    size = items.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    part = F.pmod(F.xxhash64("id", "t"), F.lit(blocks))
    return [BenchmarkIndex([tuple(r) for r in items.where(part == b).collect()], window) for b in range(blocks)]


def find_benchmark_passages(
    docs: DataFrame, indexes: list[BenchmarkIndex], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: word count, words inside benchmark windows, items found and byte ranges.

    Each index reads the documents in turn and adds to what the ones before it found, so the
    result is that of a single automaton. NULL and empty texts have no words; repeated rows get
    a result each; without benchmark items nothing is hit.
    """
    sources = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    extra = T._parse_datatype_string(FIELDS).fields
    schema = T.StructType([*sources.schema.fields, *extra])
    spans = pa.list_(pa.struct([("first_byte", pa.int64()), ("end_byte", pa.int64())]))

    def scanner(index: BenchmarkIndex, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [index.scan(t) for t in batch.column(1).to_pylist()]
                if batch.num_columns > 2:
                    old = batch.select(["text", "items", "passages"]).to_pylist()
                    found = [_merged(new, row) for new, row in zip(found, old, strict=True)]
                count, hit, items, passages = zip(*found, strict=True) if found else ((), (), (), ())
                ranges = [[{"first_byte": a, "end_byte": b} for a, b in p] for p in passages]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array([b""] * len(found), pa.binary()) if last else batch.column(1),
                        pa.array(count, pa.int64()), pa.array(hit, pa.int64()),
                        pa.array(items, pa.list_(pa.string())), pa.array(ranges, spans),
                    ],
                    names=[f.name for f in schema],
                )

        return run

    for k, index in enumerate(indexes):
        sources = sources.mapInArrow(scanner(index, k == len(indexes) - 1), schema)
    return sources.select(F.col("id").alias(id_col), *(f.name for f in extra))


def drop_contaminated(docs: DataFrame, indexes: list[BenchmarkIndex], text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that hold no benchmark window."""
    place = docs.columns.index(text_col)
    for index in indexes:

        def run(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(place).to_pylist()
                yield batch.filter(pa.array([not index.scan((t or "").encode())[1] for t in texts], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def _merged(new: tuple, old: dict) -> tuple:
    """One scan's result joined with that of the scans before it."""
    count, _, items, spans = new
    ranges = sorted([*spans, *((p["first_byte"], p["end_byte"]) for p in old["passages"])])
    joined: list[tuple[int, int]] = []
    text = fold_words(old["text"])
    for first, end in ranges:
        if joined and (first <= joined[-1][1] or not text[joined[-1][1] : first].strip()):
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((first, end))
    hit = sum(len(text[a:b].split()) for a, b in joined)
    return count, hit, sorted({*items, *old["items"]}), joined
