import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from medlattice.llm.groups import linked_groups
from medlattice.llm.jaccard_join import (
    drop_near_duplicates,
    with_components,
    with_link_counts,
)
from medlattice.llm.partenum import Similarity
from tests.llm import corpus


def reference_similar_pairs(texts, similarity):
    """Return the shingle sets and all index pairs that meet the Jaccard threshold."""
    size, shingle_sets = similarity.shingle_words, []
    for text in texts:
        words = corpus.split((text or "").encode().lower().decode())
        starts = range(max(len(words) - size + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[i : i + size]) for i in starts})
    return shingle_sets, [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= similarity.percent * len(left | right)
    ]


def reference_components(texts, similarity):
    shingle_sets, pairs = reference_similar_pairs(texts, similarity)
    labels = list(range(len(texts)))
    for a, b in pairs:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [
        (len(shingles), label)
        for shingles, label in zip(shingle_sets, labels, strict=True)
    ]


def generate_near_duplicates(seed):
    """Generate chains and clusters of edited texts near the threshold, many sharing boilerplate."""
    rng, texts = random.Random(seed), []
    for cluster_id, n_variants in enumerate([120, *[6] * 40]):
        versions = [
            corpus.generate_words(
                cluster_id,
                110 if n_variants > 6 else rng.choice([2, 7, 12, 25, 60, 200]),
            )
        ]
        for _ in range(n_variants):
            words = list(rng.choice(versions[:8]))
            pos = rng.choice([rng.randrange(len(words)), len(words)])
            words[pos : pos + rng.randint(0, 1)] = [
                f"new{rng.randrange(3)}"
            ] * rng.randint(1, 2)
            versions.append(words)
        header = corpus.generate_words(999, 12) if cluster_id % 2 else []
        texts += [" ".join(header + words) for words in versions]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "block_bytes"),
    [(Similarity(3, 90), 40_000), (Similarity(5, 80), 1 << 20)],
)
def test_components_match_brute_force(spark, similarity, block_bytes):
    texts = [
        *generate_near_duplicates(similarity.percent),
        *corpus.EDGE_CASE_TEXTS * 2,
        "ONE",
        "É b",
        "é b",
    ]
    rows = with_components(corpus.documents(spark, texts), similarity, block_bytes)
    rows = rows.orderBy("doc_id").collect()
    assert [(row.n_shingles, row.component_id) for row in rows] == reference_components(
        texts, similarity
    )
    sizes = Counter(row.component_id for row in rows)
    assert all(row.component_size == sizes[row.component_id] for row in rows)


def test_link_counts_match_brute_force(spark):
    texts = [*generate_near_duplicates(1), *corpus.EDGE_CASE_TEXTS * 2]
    similarity = Similarity(3, 85)
    degrees = Counter(
        i for pair in reference_similar_pairs(texts, similarity)[1] for i in pair
    )
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts))
    rows = (
        with_link_counts(docs, similarity, block_bytes=60_000)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_links for row in rows] == [degrees[i] for i in range(len(texts))]
    corpus.assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_sets_at_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    similarity = Similarity(1, percent)
    for union_size in range(1, 400):
        shingles = rng.integers(0, 2**64, union_size, np.uint64)
        n_differences = union_size * (100 - percent) // 100
        offset = rng.integers(n_differences + 1)
        shingle_sets = pa.array(
            [shingles[offset:], shingles[: union_size - n_differences + offset]]
        )
        signatures = similarity.signatures(shingle_sets)
        left, right = (
            set(signatures["signature"][signatures["owner"] == side]) for side in (0, 1)
        )
        assert left & right


def test_keeps_one_row_per_duplicate_group(spark, no_broadcast):
    long_text = corpus.text(1, 100_000)
    rows = [
        (5, long_text),
        (4, f"{long_text} end"),
        (None, long_text),
        (7, "a b"),
        (7, "a b"),
        (8, "A B"),
    ]
    rows += [(7, "other"), (None, "c"), (None, "c"), (9, None), (9, None), (10, " ")]
    ids, texts = zip(*rows, strict=True)
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    result = deduplicated_df.collect()
    expected = [rows[i] for i in (1, 3, 6, 7, 9, 10, 11)]
    assert Counter((row.doc_id, row.text) for row in result) == Counter(expected)
    corpus.assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert with_components(corpus.documents(spark, [])).collect() == []


def test_contracts_graph_too_large_for_one_task(spark):
    edges = [(node, node + 1) for node in range(300) if node % 100 != 99]
    rows = linked_groups(
        spark.createDataFrame(edges, "id long, neighbour long"), 80
    ).collect()
    assert sorted(row.id for row in rows) == list(range(300))
    assert len({row.label for row in rows}) == 3
    assert all(row.id // 100 == row.label // 100 for row in rows)
