"""From raw documents to training sequences, one operator after the other.

Each stage is a function of the session, the documents that the stage before it kept, and the
folder of the tables. All but the last return documents with the columns they came with. ``run``
writes every stage's result before the next one reads it, so a failure costs one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.llm.common import read_table
from revpulse.llm.decontaminate import benchmark_indexes, drop_contaminated
from revpulse.llm.line_templates import drop_boilerplate_lines
from revpulse.llm.packing import pack_documents
from revpulse.llm.quality_net import keep_good_documents
from revpulse.llm.queries import train_on_unheld_labels
from revpulse.llm.simhash import keep_one_of_each
from revpulse.session import scratch_path


def keep_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the quality network accepts."""
    return keep_good_documents(docs, train_on_unheld_labels(spark, docs, location))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents without lines that recur across the corpus; ``n_chars`` follows the text."""
    cleaned = drop_boilerplate_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, benchmark_indexes(read_table(spark, location, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Packed sequences of the documents in ``location``, after all stages."""
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, location, "documents")
    for name, stage in STAGES:
        stage(spark, docs, location).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
