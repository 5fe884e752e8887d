import pytest

from medlattice.llm.labels import (
    BLOOM_FILTER_ROWS,
    filter_positive_documents,
    split_by_bloom_filter,
)
from tests.llm import corpus

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize("sieve_rows", [BLOOM_FILTER_ROWS, 4, 1])
def test_positive_filter_is_exact_regardless_of_bloom_filter_saturation(
    spark, no_broadcast, sieve_rows
):
    ids = [*range(-200, 200), 4, None]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(-600, 600)]
    labels += [(None, 1), (1, None), (2, 1), (2, 1), (8, 0)]
    docs = corpus.documents(spark, [None] * len(ids), ids)
    positive_df = filter_positive_documents(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), "quality", sieve_rows
    )
    expected = [*set(range(-200, 200, 4)) - {8}, 2, 4]
    assert sorted(row.doc_id for row in positive_df.collect()) == sorted(expected)


def test_empty_labels_return_no_positive_documents(spark):
    docs = corpus.documents(spark, ["a"])
    labels = spark.createDataFrame([], LABEL_SCHEMA)
    assert filter_positive_documents(docs, labels, "quality").collect() == []


def test_bloom_filter_has_low_false_positive_rate(spark, no_broadcast):
    docs = spark.range(100_000).toDF("doc_id")
    ids = spark.range(0, 100_000, 100).selectExpr("cast(id AS int) AS doc_id")
    candidates_df, rejected_df = split_by_bloom_filter(docs, ids, rows=1024)
    candidate_ids = {row.doc_id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(0, 100_000, 100))
    assert 100_000 - rejected_df.count() == len(candidate_ids) < 3000
    assert "BroadcastHashJoin" in corpus.get_physical_plan(candidates_df)
