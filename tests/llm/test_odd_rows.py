"""Every document operator gives a row for each odd row, and none for an empty table."""

import numpy as np
import pytest

from revpulse.llm.decontaminate import BenchmarkIndex, drop_contaminated, find_benchmark_passages
from revpulse.llm.licences import find_licences
from revpulse.llm.line_templates import drop_boilerplate_lines
from revpulse.llm.packing import pack_documents
from revpulse.llm.quality_net import fit_quality_net, keep_good_documents, score_quality
from revpulse.llm.repeated_passages import drop_repeated_passages
from revpulse.llm.simhash import keep_one_of_each, near_duplicates
from revpulse.llm.toxicity import fit_toxicity, score_toxicity

from .samples import odd_documents

NET = fit_quality_net([b"good text", b"%%% ###"] * 4, np.array([1, 0] * 4, np.float32), epochs=2)
TOXIC = fit_toxicity([b"kind words here", b"awful words here"] * 4, np.array([0, 1] * 4, np.float32))
INDEXES = [BenchmarkIndex([("7", b"one two")])]

PER_DOCUMENT = {
    "quality": lambda docs: score_quality(docs, NET),
    "toxicity": lambda docs: score_toxicity(docs, TOXIC),
    "benchmark": lambda docs: find_benchmark_passages(docs, INDEXES),
    "licences": find_licences,
    "lines": drop_boilerplate_lines,
    "simhash": near_duplicates,
    "repeats": drop_repeated_passages,
}


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_row_per_document(spark, name):
    docs = odd_documents(spark)
    found = [r["doc_id"] for r in PER_DOCUMENT[name](docs).collect()]
    assert sorted(found, key=str) == sorted([1, 2, 3, 4, 5, 6, 6, None, 8], key=str)
    assert PER_DOCUMENT[name](docs.limit(0)).count() == 0


def test_filters_keep_all_columns(spark):
    docs = odd_documents(spark)
    for kept in (keep_good_documents(docs, NET), drop_contaminated(docs, INDEXES), keep_one_of_each(docs)):
        assert kept.columns == docs.columns
    left = {r["doc_id"] for r in drop_contaminated(docs, INDEXES).collect()}
    assert left == {1, 2, 3, 4, 5, None, 8}  # 6 holds the benchmark item "one two"
    # 1, 2 and 8 have no words and 3 and 4 are copies; the smallest id of each stays.
    assert sorted((r["doc_id"] for r in keep_one_of_each(docs).collect()), key=str) == sorted([1, 3, 5, 6, 6, None], key=str)


def test_packing_counts_empty_documents(spark):
    docs = odd_documents(spark)
    found = pack_documents(docs, with_ids=False).groupBy("doc_id").sum("length").collect()
    lengths = {r["doc_id"]: r[1] for r in found}
    assert len(lengths) == 8 and lengths[1] == lengths[2] == 1
    assert pack_documents(docs.limit(0)).count() == 0
