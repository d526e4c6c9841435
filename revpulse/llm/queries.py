"""Each corpus operator applied to the tables of a folder, with its production parameters.

Every function takes the session and the folder that holds ``documents.parquet`` and the other
tables, and returns one result row per document, page, piece or neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fold, read_table
from .decontaminate import benchmark_indexes, find_benchmark_passages
from .licences import find_licences
from .line_templates import drop_boilerplate_lines
from .packing import pack_documents
from .quality_net import QualityNet, score_quality, train_quality_net
from .repeated_passages import drop_repeated_passages
from .simhash import near_duplicates
from .toxicity import score_toxicity, train_toxicity
from .url_templates import judge_urls
from .vector_search import nearest_neighbours

# Hosts and path beginnings that are decided by hand.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def train_on_unheld_labels(spark: SparkSession, docs: DataFrame, location: str) -> QualityNet:
    """The quality network, fitted without the third of the labels that is held out for testing."""
    labels = read_table(spark, location, "labels")
    return train_quality_net(docs, labels.where(fold("doc_id", 3) != 1))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Probability that each document is of good quality; ``held_out`` marks the test documents."""
    docs = read_table(spark, location, "documents")
    scored = score_quality(docs, train_on_unheld_labels(spark, docs, location))
    return _decided(scored, fold("doc_id", 3) == 1)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Probability that each document is toxic, with its toxic passages; a fifth is held out for testing."""
    docs, labels = read_table(spark, location, "documents"), read_table(spark, location, "labels")
    model = train_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return _decided(score_toxicity(docs, model), fold("doc_id", 5) == 0)


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document stand in benchmark windows, and a digest of the items found."""
    docs, benchmark = read_table(spark, location, "documents"), read_table(spark, location, "benchmark")
    found = find_benchmark_passages(docs, benchmark_indexes(benchmark))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, location, "documents"), with_ids=False)


def documents_without_boilerplate(spark: SparkSession, location: str) -> DataFrame:
    """Every document without its boilerplate lines, and how many were taken out."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return drop_boilerplate_lines(docs, count_col="n_dropped")


def simhash_components(spark: SparkSession, location: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    found = near_duplicates(read_table(spark, location, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule or path template."""
    return judge_urls(read_table(spark, location, "pages"), URL_RULES)


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document an earlier one has already, and a digest of the rest."""
    found = drop_repeated_passages(read_table(spark, location, "documents"))
    return found.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(read_table(spark, location, "embeddings"), "vec_id % 20 = 0")


def licence_labels(spark: SparkSession, location: str) -> DataFrame:
    """The licences that each document names, by complete phrases and by longer notices."""
    found = find_licences(read_table(spark, location, "documents"))
    starts = F.transform("phrases", lambda p: p["first"])
    base, notices = F.transform("phrases", lambda p: p["label"]), F.transform("notices", lambda n: n["label"])
    return found.select(
        "doc_id", "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, notices)), ",").alias("labels"),
        "score",
    )


def _decided(scored: DataFrame, held_out) -> DataFrame:
    rest = [c for c in scored.columns if c not in ("doc_id", "score")]
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted, *rest)
