import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from medlattice.llm.mixing import mix_sources, apply_mix
from tests.llm import corpus

SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes, weights, share, max_epochs):
    targets, budget = {}, share * sum(sizes.values())
    while remaining := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            s: max_epochs * sizes[s]
            for s in remaining
            if scale * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


def test_each_source_meets_target_regardless_of_partitioning(spark, settings):
    rng = random.Random(0)
    source_order = ["B", "a", "blank", "hot", "￿", "\U0001f600", None]
    sources = ["hot"] * 300 + ["B"] * 5 + ["a"] * 150 + ["￿", "\U0001f600", None] * 60
    rows = [
        (i, source, corpus.text(i, rng.randrange(40)))
        for i, source in enumerate(sources)
    ]
    rows += [(-1, "blank", None), (None, "hot", corpus.text(1, 3000))]
    docs = corpus.with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    mix_df = mix_sources(docs, (3, 1, 2), share=1.5, max_epochs=2)
    result = mix_df.orderBy("doc_id").collect()
    sizes = {
        s: sum(len(corpus.split(row[2])) for row in rows if row[1] == s)
        for s in source_order
    }
    weights = dict(zip(source_order, (3, 1, 2) * 3, strict=False))
    for source, target in reference_targets(sizes, weights, 1.5, 2).items():
        source_rows = [row for row in result if row.source == source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)
        assert all(row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1
    corpus.assert_conflicting_columns_preserved(result)

    word_counts = Counter()
    original_texts = {row[0]: row[2] for row in rows}
    for sampled_row in apply_mix(mix_df).collect():
        word_counts[sampled_row.doc_id] += len(corpus.split(sampled_row.text))
        assert original_texts[sampled_row.doc_id].startswith(sampled_row.text)
    assert word_counts == {row.doc_id: row.taken for row in result if row.taken}
    with settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        repartitioned_mix_df = mix_sources(
            docs.repartition(5), (3, 1, 2), share=1.5, max_epochs=2
        )
        assert repartitioned_mix_df.orderBy("doc_id").collect() == result


def test_duplicate_rows_split_quota_and_unlisted_sources_get_zero(spark):
    rows = [(1, "a", "w " * 10)] * 4 + [(2, "b", "w " * 60), (3, None, "w " * 200_000)]
    mix_df = mix_sources(
        spark.createDataFrame(rows, SCHEMA), {"a": 20, None: 100_030}, share=0.5
    )
    assert sorted(mix_df.select("doc_id", "taken").collect()) == [(1, 5)] * 4 + [
        (2, 0),
        (3, 100_030),
    ]
    assert apply_mix(mix_df).agg(F.max(F.length("text"))).first()[0] == 200_059


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "a", " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix_df = mix_sources(spark.createDataFrame(rows, SCHEMA), (1,))
    assert [(row.target, row.taken) for row in mix_df.collect()] == [(0, 0)] * len(rows)
    assert apply_mix(mix_df).collect() == []


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(spark.createDataFrame([], SCHEMA), (1, -1))
