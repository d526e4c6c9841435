"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors are spread over lists of similar size, each around a centroid; a vector near the border
of lists goes to all of them, which it finds with a graph over the centroids. A query reads every list
that is hardly farther away than its nearest, and is compared exactly with the vectors in them. Only
centroids are held in memory; lists are read by the task that compares them (SPANN, Chen et al.,
2021).

The nearest few lists come first. Their best scores are what a vector of the other lists has to reach,
so these lists are read in full but return little.

One more coordinate gives all vectors the same length, which turns the largest inner product into
the smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


class CentroidGraph:
    """Centroids linked to their nearest others, searched from a few entry points."""

    def __init__(self, centroids: np.ndarray, degree: int = 16, entries: int = 8, seed: int = 7):
        self.centroids = centroids
        self.norms = (centroids**2).sum(axis=1)
        count = len(centroids)
        rng = np.random.default_rng(seed)
        self.entries = rng.permutation(count)[:entries]
        near = np.empty((count, min(degree, count)), dtype=np.int64)
        for at in range(0, count, 512):
            away = self.norms - 2 * centroids[at : at + 512] @ centroids.T
            near[at : at + 512] = np.argsort(away, axis=1, kind="stable")[:, : near.shape[1]]
        # A few links to anywhere keep the graph in one piece.
        self.links = np.concatenate([near, rng.integers(0, count, (count, 4))], axis=1)

    def nearest(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the ``width`` nearest centroids found, nearest first, and their distances."""
        rows = np.arange(len(vectors))[:, None]
        own = (vectors**2).sum(axis=1)[:, None]
        width = min(width, len(self.centroids))
        seen = np.zeros((len(vectors), len(self.centroids)), dtype=bool)
        ids = np.full((len(vectors), width), -1)
        away = np.full((len(vectors), width), np.inf)
        new = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        open_ = np.zeros_like(ids, dtype=bool)
        while True:
            new = np.sort(new, axis=1)
            fresh = ~seen[rows, new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[rows, new] = True
            gap = self.norms[new] - 2 * np.einsum("nd,nkd->nk", vectors, self.centroids[new]) + own
            ids = np.concatenate([ids, new], axis=1)
            away = np.concatenate([away, np.where(fresh, np.maximum(gap, 0), np.inf)], axis=1)
            open_ = np.concatenate([open_, fresh], axis=1)
            order = np.argsort(away, axis=1, kind="stable")[:, :width]
            ids, away, open_ = (np.take_along_axis(a, order, axis=1) for a in (ids, away, open_))
            if not open_.any():
                return ids, np.sqrt(away)
            # The nearest centroid not yet followed, or any of the list again where all are.
            step = open_.argmax(axis=1)[:, None]
            new = self.links[np.take_along_axis(ids, step, axis=1)[:, 0]]
            open_[rows, step] = False

    def ranked(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All centroids for each vector, nearest first, and their distances."""
        away = self.norms - 2 * vectors @ self.centroids.T + (vectors**2).sum(axis=1)[:, None]
        ids = np.argsort(away, axis=1, kind="stable")
        return ids, np.sqrt(np.maximum(np.take_along_axis(away, ids, axis=1), 0))


def balanced_centroids(sample: np.ndarray, count: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """k-means centres in which a list that has grown too long loses vectors to its neighbours.

    Lists that stay far below the average size are dissolved in the end: a query that reads only
    such a list, around a few outliers, would find too few neighbours.
    """
    rng = np.random.default_rng(seed)
    centres = sample[rng.permutation(len(sample))[:count]].copy()
    penalty = np.zeros(len(centres))
    for _ in range(rounds):
        away = (centres**2).sum(axis=1) - 2 * sample @ centres.T
        own = (away + penalty).argmin(axis=1)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        penalty += 0.05 * away.std() * (sizes / max(sizes.mean(), 1) - 1)
    sizes = np.bincount(((centres**2).sum(axis=1) - 2 * sample @ centres.T).argmin(axis=1), minlength=len(centres))
    return centres[4 * sizes >= sizes.mean()]


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    list_rows: int = 1000,
    most_lists: int = 4096,
    sample_rows: int = 20_000,
    border: float = 1.08,
    reach: float = 1.15,
    first_lists: int = 4,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that ``is_query`` (SQL) selects.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and the ``score`` in double precision;
    equal scores go to the smaller id, and a query never finds its own row. Centroids are fitted on
    at most ``sample_rows`` vectors and number at most ``most_lists``; all vectors are indexed. A
    vector also joins lists up to ``border`` times as far as its nearest, and a query reads all lists up
    to ``reach`` times as far, the nearest ``first_lists`` of them before the others. NULL and zero vectors and those with NULL or non-finite components take
    no part, nor do rows without an id; vectors must have one length. Identical vectors are searched
    for once, and of their ids only the smallest k + 1 can be an answer, so copies cost no time.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    value = F.col(vector_col)
    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull() & sound).select(
        F.col(id_col).cast("bigint").alias("id"), value.cast(kind).alias("vector"), F.expr(is_query).alias("asks")
    )
    one_of = Window.partitionBy("vector").orderBy("id")
    answers = rows.select("id", "vector").withColumn("n", F.row_number().over(one_of)).where(F.col("n") <= k + 1)
    answers = answers.select("id", "vector", (F.col("n") == 1).alias("first")).checkpoint()
    asking = rows.where("asks").groupBy("vector").agg(F.min("id").alias("query")).checkpoint()

    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest, count = answers.agg(F.sqrt(F.max(squares)), F.count("*")).first()
    empty = spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double").withColumnRenamed("id", id_col)
    if not count:
        return empty
    lists = max(1, min(most_lists, math.ceil(count / list_rows)))
    sample = answers.where("first").orderBy(F.xxhash64("id")).limit(sample_rows).select("vector").toArrow()
    centroids = balanced_centroids(_lengthened(_matrix(sample.column(0)), longest), lists)
    graph = spark.sparkContext.broadcast(CentroidGraph(centroids))
    # Lists and their queries are dealt out in blocks, so that a task's share stays the same at any size.
    vector_blocks = max(1, math.ceil(count / lists / (8 * list_rows)))
    query_blocks = max(1, math.ceil(asking.count() / (16 * list_rows)))  # a list may be read by all queries

    def file_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            ids, away = (found[:, :8] for found in graph.value.nearest(_lengthened(_matrix(part.column("vector")), longest), 16))
            row, place = np.nonzero((away <= border * away[:, :1] + 1e-9) & np.isfinite(away))
            yield part.take(pa.array(row)).append_column("list", pa.array(ids[row, place]))

    def route_queries(first: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in _slices(batches):
                ids, away = graph.value.ranked(_directed(_matrix(part.column("vector")), longest))
                own = slice(0, first_lists) if first else slice(first_lists, None)
                row, place = np.nonzero(away[:, own] <= reach * away[:, :1] + 1e-9)
                yield part.take(pa.array(row)).append_column("list", pa.array(ids[:, own][row, place]))

        return run

    def spread(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    postings = (
        answers.select("id", "vector").mapInArrow(file_vectors, f"id bigint, vector {kind}, list bigint")
        .withColumn("part", F.pmod("id", F.lit(vector_blocks)).cast("int")).withColumn("turn", spread(query_blocks))
    )
    keys = ["list", "part", "turn"]
    order = [F.desc("score"), F.asc("id")]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return _best(left, right, k + 1)

    def read(queries: DataFrame, first: bool) -> DataFrame:
        routed = (
            queries.select(F.col("query").alias("id"), "vector", "least")
            .mapInArrow(route_queries(first), f"id bigint, vector {kind}, least double, list bigint")
            .withColumn("turn", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn("part", spread(vector_blocks))
        )
        return routed.groupBy(*keys).cogroup(postings.groupBy(*keys)).applyInArrow(compare, "query bigint, id bigint, score double")

    def best(found: DataFrame) -> DataFrame:
        found = found.groupBy("query", "id").agg(F.max("score").alias("score"))
        return found.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("n") <= k + 1)

    near = best(read(asking.withColumn("least", F.lit(float("-inf"))), True)).checkpoint()
    least = near.where(F.col("n") == k + 1).select("query", F.col("score").alias("least"))
    others = asking.join(least, "query", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    found = best(near.drop("n").unionByName(read(others, False)))
    everyone = rows.where("asks").select("vector", F.col("id").alias("query_id")).join(asking, "vector").select("query", "query_id")
    return (
        everyone.join(found, "query").where(F.col("id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _directed(queries: np.ndarray, length: float) -> np.ndarray:
    """The queries at ``length``, with 0 for the extra coordinate: only their direction counts."""
    scaled = queries / np.sqrt((queries**2).sum(axis=1, keepdims=True)) * length
    return np.column_stack([scaled, np.zeros(len(queries))])


def _lengthened(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with one more coordinate that brings each to ``length``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(length**2 - (vectors**2).sum(axis=1), 0))])


def _best(queries: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """Each query's k best vectors of one block that reach its least score, summed alike for equal vectors."""
    found: list[pd.DataFrame] = []
    if queries.num_rows and postings.num_rows:
        asked, known = _matrix(queries["vector"]), _matrix(postings["vector"])
        query_ids, ids = queries["id"].to_numpy(), postings["id"].to_numpy()
        bounds = queries["least"].to_numpy()[:, None]
        for at in range(0, len(asked), 256):
            scores, least = asked[at : at + 256] @ known.T, bounds[at : at + 256]
            if len(ids) > k:
                least = np.maximum(least, np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k, None])
            slack = np.where(np.isfinite(least), 1e-9 * np.abs(least) + 1e-12, 0)
            row, place = np.nonzero(scores >= least - slack)
            exact = (asked[at + row] * known[place]).sum(axis=1)
            part = pd.DataFrame({"query": query_ids[at + row], "id": ids[place], "score": exact})
            part = part.sort_values(["query", "score", "id"], ascending=[True, False, True])
            found.append(part.groupby("query").head(k))
    result = pd.concat(found) if found else pd.DataFrame({"query": [], "id": [], "score": []})
    return pa.Table.from_pandas(
        result, pa.schema([("query", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]), preserve_index=False
    )
