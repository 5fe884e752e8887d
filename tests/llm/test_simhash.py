import random
from collections import Counter
from itertools import combinations

import pytest
import regex
from xxhash import xxh64_intdigest

from medlattice.llm.simhash import (
    near_fingerprints,
    table_masks,
    with_fingerprints,
    with_neighbour_counts,
)
from tests.llm import corpus


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def plain_fingerprint(text):
    bit_weights = [0] * 64
    for term, count in Counter(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    ).items():
        term_hash = xxh64_intdigest(term.encode(), seed=42)
        for bit in range(64):
            bit_weights[bit] += (
                min(len(term), 12)
                * count.bit_length()
                * (1 if term_hash >> bit & 1 else -1)
            )
    return to_signed_int64(
        sum(1 << bit for bit, weight in enumerate(bit_weights) if weight > 0)
    )


def test_fingerprints_match_reference_for_edge_case_and_duplicate_rows(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "ab cd",
        "x " * 8,
        corpus.text(1),
        corpus.text(1),
        corpus.text(2, 200_000),
    ]
    ids = [None, *range(len(texts) - 4), 50, 50, 50]
    rows = with_fingerprints(
        corpus.with_conflicting_columns(corpus.documents(spark, texts, ids))
    ).collect()
    assert Counter((row.doc_id, row.fingerprint) for row in rows) == Counter(
        zip(ids, map(plain_fingerprint, texts), strict=True)
    )
    corpus.assert_conflicting_columns_preserved(rows)


def test_small_edit_changes_few_bits(spark):
    texts = [corpus.text(1, 400), corpus.text(1, 400) + " more", corpus.text(2, 400)]
    rows = with_fingerprints(corpus.documents(spark, texts)).orderBy("doc_id").collect()
    original, edited, unrelated = (row.fingerprint for row in rows)
    assert (
        hamming_distance(original, edited)
        <= 4
        < 16
        <= hamming_distance(original, unrelated)
    )


@pytest.mark.parametrize(("radius", "tile_rows"), [(3, 8), (1, 512)])
def test_pairs_within_hamming_radius_match_brute_force(spark, radius, tile_rows):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = [
        to_signed_int64(
            rng.choice(centres)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
        for _ in range(300)
    ]
    df = spark.createDataFrame(
        [(value,) for value in [*fingerprints, None]], "fingerprint long"
    )
    pairs = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
    ]
    actual_pairs = near_fingerprints(df, radius, tile_rows).collect()
    assert sorted(map(tuple, actual_pairs)) == [
        pair for pair in pairs if pair[2] <= radius
    ]
    expected_counts = [
        (a, sum(hamming_distance(a, b) <= radius for b in fingerprints) - 1)
        for a in fingerprints
    ]
    actual_counts = with_neighbour_counts(df, radius, tile_rows).collect()
    assert Counter(map(tuple, actual_counts)) == Counter([*expected_counts, (None, 0)])


def test_empty_input_returns_no_rows(spark):
    assert (
        with_neighbour_counts(with_fingerprints(corpus.documents(spark, []))).collect()
        == []
    )


def test_rejects_invalid_radius():
    with pytest.raises(ValueError, match="radius"):
        table_masks(62)
