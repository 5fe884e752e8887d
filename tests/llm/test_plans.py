"""Tests for the corpus plans and pipeline, using the sample datasets and synthetic tables."""

from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from medlattice.llm import plans
from medlattice.llm.tables import SCHEMAS, read_table
from medlattice.scratch import materialize
from tests.comparison import assert_matches_sql
from tests.llm import corpus
from tests.llm.test_packing import validate_and_count_sequences


def write_tables(spark, output_dir, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_components_match_reference_sql(spark, larger_data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{larger_data_dir}/documents.parquet").create_view(
            "documents"
        )
        components_df = plans.near_duplicate_components(spark, larger_data_dir)
        assert assert_matches_sql(
            components_df, connection, plans.NEAR_DUPLICATE_COMPONENTS_SQL
        )


@pytest.mark.parametrize(
    ("plan", "label", "bar"),
    [(plans.toxicity_scores, "toxic", 0.85), (plans.quality_scores, "quality", 0.95)],
)
def test_held_out_balanced_accuracy_meets_threshold(
    spark, larger_data_dir, plan, label, bar
):
    scores = plan(spark, larger_data_dir).toArrow().to_pandas()
    assert len(scores) == read_table(spark, larger_data_dir, "documents").count()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{larger_data_dir}/labels.parquet")
    )
    balanced_accuracy = (
        (held_out.predicted == held_out[label]).groupby(held_out[label]).mean().mean()
    )
    assert balanced_accuracy >= bar


def test_license_report_separates_short_names_from_other_notices(spark, tmp_path):
    texts = [
        "CC BY-NC. All rights reserved; cc by nc, Apache License, Version 2.0",
        None,
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    report = plans.license_report(spark, write_tables(spark, tmp_path, documents=rows))
    assert sorted(report.collect()) == [
        (
            0,
            14,
            3,
            0,
            9,
            "apache-2,cc-by-nc",
            "all-rights-reserved,apache-2,cc-by-nc",
            1.0,
        ),
        (1, 0, 0, None, None, "", "", 0.0),
    ]


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    """Write tables with nulls in every column, duplicate rows and IDs, and conflicting labels."""
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "x" * 20_000,
        *(corpus.text(seed % 4) for seed in range(6)),
    ]
    rows = [
        (doc_id, text, None, [None, ""][doc_id % 2], None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[-1],
        *((doc_id, corpus.text(9), "en", "a", -1) for doc_id in (None, 0, -(2**63))),
    ]
    labels = [(doc_id, doc_id % 2, doc_id // 2 % 2) for doc_id in range(20)]
    labels += [(None, 1, 1), (3, None, None), (9, 0, 1)]
    return write_tables(
        spark, tmp_path_factory.mktemp("odd"), documents=rows, labels=labels
    )


@pytest.mark.parametrize(
    ("plan", "holds"),
    [
        (plans.texts_without_repeats, "(n_removed_words = 0) = (size(removed) = 0)"),
        (
            plans.license_report,
            "n_base = 0 AND first_word IS NULL AND labels = '' AND score = 0",
        ),
        (plans.toxicity_scores, "score BETWEEN 0 AND 1 AND held_out IS NOT NULL"),
        (plans.quality_scores, "score BETWEEN 0 AND 1 AND held_out IS NOT NULL"),
        (
            plans.source_mix,
            "taken BETWEEN 0 AND 2 * size AND target <= 2 * source_size",
        ),
        (
            plans.quality_verdicts,
            "base_failed = (n_words < 50) AND NOT (kept AND base_failed)",
        ),
        (plans.near_duplicate_components, "doc_id IS NULL OR component_id <= doc_id"),
        (plans.sequence_layout, "length > 0 AND offset + length <= 4096"),
    ],
)
def test_returns_valid_result_for_every_edge_case_row(spark, odd_folder, plan, holds):
    rows = plan(spark, odd_folder).withColumn("holds", F.expr(holds)).collect()
    assert all(row.holds for row in rows)
    expected = Counter(
        row.doc_id for row in read_table(spark, odd_folder, "documents").collect()
    )
    assert (
        Counter(row.doc_id for row in rows if not row.asDict().get("piece")) == expected
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    passage = corpus.text(500, 60)
    texts = {seed: corpus.text(seed, 200) for seed in range(30)}
    texts |= {
        30: None,
        31: " ### ".join(corpus.generate_words(31, 200)),
        32: texts[0],
        33: f"{texts[1]} appended",
        34: f"{corpus.text(34)} {passage}",
        35: f"{passage} {corpus.text(35)}",
        36: passage,
        None: corpus.text(37, 5000),
    }
    rows = [
        (doc_id, text, None, [None, "a", "b"][(doc_id or 0) % 3], None)
        for doc_id, text in texts.items()
    ]
    labels = [(seed, 1, 0) for seed in range(20)]
    input_dir = write_tables(spark, tmp_path, documents=[*rows, rows[2]], labels=labels)
    conflicting_columns = dict.fromkeys(
        ["kept", "size", "removed", "epoch"], F.lit("mine")
    )
    docs = input_df = corpus.with_conflicting_columns(
        read_table(spark, input_dir, "documents")
    ).withColumns(conflicting_columns)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, input_dir))
        results.append(docs.collect())
    filtered, deduplicated, cleaned, mixed, packed = results
    assert Counter(row.doc_id for row in filtered) == Counter(
        [*texts.keys() - {30, 31}, 2]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        texts.keys() - {30, 31, 32, 33}
    )
    expected = {row.doc_id: row.text for row in deduplicated if row.doc_id != 36} | {
        35: corpus.text(35)
    }
    assert {row.doc_id: row.text for row in cleaned} == expected
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (cleaned, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=2)
    assert all(
        (row.n_chars, row.kept, row.size) == (len(row.text), "mine", "mine")
        for row in mixed
    )
    corpus.assert_conflicting_columns_preserved(mixed)
    assert Counter(row.doc_id for row in packed if not row.piece) == Counter(
        r.doc_id for r in mixed
    )
    assert validate_and_count_sequences(packed, 4096)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents=[], labels=[])
    ).isEmpty()
