"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
import uuid
import zlib
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medlattice.llm.frames import sanitized_text
from medlattice.llm.words import TokenizedTexts
from medlattice.llm.workers import to_list_array, map_chunks, ranges, prefix_sums

# Number of words in each worker's token id cache (tens of megabytes).
WORD_CACHE_SIZE = 1_500_000
_CHUNK_BYTES = 4 << 20


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_id: int,
    by_word: bool = False,
    keep_ids: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids`` per piece.

    Each document is encoded without special tokens, and ``eos_id`` is appended. Documents longer
    than ``max_tokens`` are split into full pieces and a remainder. ``start`` is the piece's token
    offset in the document, and the checksum covers the ids as little-endian 32-bit integers. A null
    or empty text yields only ``eos_id``. Every row is processed, even with a null or duplicate
    ``doc_id``; other columns are dropped.

    ``tokenizer_file`` is a ``tokenizers`` file that must be readable on every executor. Set
    ``by_word`` if the tokenizer discards whitespace and no token crosses a word boundary: each
    worker then encodes a word once and caches the result.
    """
    if max_tokens < 1:
        raise ValueError("a piece holds at least one token")
    run = uuid.uuid4()

    def tokenize_batches(batches):
        encoder = _get_encoder(tokenizer_file, by_word, run)
        for batch in batches:
            ids, token_counts = encoder.encode(batch["text"])
            pieces = _split_token_ids(
                np.insert(ids, np.cumsum(token_counts), eos_id),
                token_counts + 1,
                max_tokens,
            )
            pieces = pieces.set_column(0, "doc_id", batch["doc_id"].take(pieces["row"]))
            yield pieces if keep_ids else pieces.drop_columns("ids")

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    return map_chunks(
        texts,
        tokenize_batches,
        f"{schema}, ids array<int>" if keep_ids else schema,
        _CHUNK_BYTES,
    )


def _split_token_ids(
    ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_tokens)
    row_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = ranges(0, piece_counts)
    lengths = np.minimum(
        token_counts[row_indices] - piece_indices * max_tokens, max_tokens
    )
    ids_uint32 = ids.astype("<u4")
    checksums = [
        zlib.crc32(ids_uint32[start:stop])
        for start, stop in pairwise(prefix_sums(lengths).tolist())
    ]
    return pa.record_batch(
        {
            "row": row_indices,
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids_crc32": np.int64(checksums),
            "ids": to_list_array(ids, lengths),
        }
    )


class _Encoder:
    """Encodes texts into a flat array of token ids and a token count per text."""

    def __init__(self, tokenizer_file: str):
        # Spark already runs a worker on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = self._id_lists(texts)
        return (
            id_lists.flatten().to_numpy(),
            id_lists.value_lengths().to_numpy().astype(np.int64),
        )

    def _id_lists(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        batches = batched(texts.to_numpy(zero_copy_only=False), 64)
        id_lists = [
            encoding.ids
            for batch in batches
            for encoding in encode(batch, add_special_tokens=False)
        ]
        return pa.array(id_lists, pa.list_(pa.int32()))


class _CachedWordEncoder(_Encoder):
    """Encodes each new word separately and caches its token ids."""

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file)
        self._words = pa.array([], pa.large_string())
        self._ids = self._id_lists(self._words)
        probe = pa.array([" It's 12  o'clock,\tof the\nday. "])
        if not np.array_equal(self.encode(probe)[0], super().encode(probe)[0]):
            raise ValueError(f"{tokenizer_file} cannot be applied word by word")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts)
        id_lists = self._recall(words.vocabulary).take(words.codes)
        return id_lists.flatten().to_numpy(), words.per_text(
            id_lists.value_lengths().to_numpy()
        )

    def _recall(self, vocabulary: pa.Array) -> pa.ListArray:
        if len(self._words) > WORD_CACHE_SIZE:
            # Frequent words tend to be cached first, so keep the older half and evict the rest.
            older_half = slice(WORD_CACHE_SIZE // 2)
            self._words, self._ids = self._words[older_half], self._ids[older_half]
        # Look up cached words in the vocabulary so the hash table is built on the smaller side.
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._id_lists(uncached_words)])
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_file: str, by_word: bool, run: uuid.UUID) -> _Encoder:
    """Return this worker's encoder, cached across tasks of the same ``run``."""
    return _CachedWordEncoder(tokenizer_file) if by_word else _Encoder(tokenizer_file)
