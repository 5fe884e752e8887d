import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, permutations

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from medlattice.llm.packing import (
    assemble_sequences,
    best_fit,
    lower_bound,
    pack_pieces,
)
from medlattice.llm.tokens import tokenize_and_split
from tests.llm import corpus


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_token_ids_match_tokenizer_output(spark, name, by_word):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "it's<|endoftext|>ΟΔΟΣ ́x 12\x85y",
        corpus.text(1, 50_000),
    ]
    texts += [corpus.text(2, 70)] * 2
    ids = [None, *range(len(texts) - 3), 99, 99]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = Counter()
    for doc_id, text in zip(ids, texts, strict=True):
        tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(tokens), 128)):
            piece_tokens = tuple(tokens[start : start + 128])
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected[
                doc_id, piece_index, start, len(piece_tokens), checksum, piece_tokens
            ] += 1
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts, ids))
    packed_df = pack_pieces(
        tokenize_and_split(docs, get_tokenizer_path(name), 128, 1, by_word), 128
    )
    rows = packed_df.collect()
    assert Counter((*row[:5], tuple(row.ids)) for row in rows) == expected
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(rows, 128)
    assert all(
        sequences[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in rows
    )


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    docs = corpus.documents(spark, ["a b"])
    with pytest.raises(PythonException, match="word by word"):
        tokenize_and_split(
            docs, get_tokenizer_path("byte_bpe_50k.json"), 8, 1, by_word=True
        ).collect()


def test_lower_bound_is_valid_and_tighter_than_volume_bound():
    rng = random.Random(0)
    for _ in range(120):
        capacity = rng.randint(1, 30)
        lengths = np.int64([rng.randint(0, capacity) for _ in range(rng.randint(1, 6))])
        optimum = min(
            best_fit(np.int64(order), capacity)[0].max() + 1
            for order in permutations(lengths)
        )
        assert (
            -(-lengths.sum() // capacity) <= lower_bound(lengths, capacity) <= optimum
        )
    assert lower_bound(np.full(100, 34), 100) == 50
    assert lower_bound(np.int64([80] * 10 + [25] * 8), 100) == 12


def test_repacking_across_partitions_approaches_global_best_fit(spark):
    rng = random.Random(0)
    lengths = [rng.randint(15, 60) for _ in range(3000)] + [100] * 50 + [None, 0]
    pieces = corpus.with_conflicting_columns(
        spark.createDataFrame([(n,) for n in lengths], "length int")
    )
    rows = pack_pieces(pieces, 100, partition_pieces=100).collect()
    assert Counter(row.length for row in rows) == Counter(lengths)
    corpus.assert_conflicting_columns_preserved(rows)
    assert all(row.lower_bound <= row.partition_sequences for row in rows)
    assert max(row.partition for row in rows) > len(lengths) / 100
    baseline_count = (
        best_fit(np.int64(sorted(filter(None, lengths), reverse=True)), 100)[0].max()
        + 1
    )
    assert validate_and_count_sequences(rows, 100) <= 1.015 * baseline_count


def test_accepts_empty_input_and_rejects_oversized_pieces(spark):
    empty_df = tokenize_and_split(
        corpus.documents(spark, []), get_tokenizer_path("word_bpe_49k.json"), 8, 1
    )
    assert pack_pieces(empty_df, 8).collect() == []
    with pytest.raises(ValueError, match="capacity"):
        pack_pieces(spark.createDataFrame([(9,)], "length long"), 8)
