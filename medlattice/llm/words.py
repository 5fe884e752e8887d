"""Tokenize a chunk of texts into flat arrays to avoid per-word Python loops."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from medlattice.llm.workers import prefix_sums


def _build_byte_classes(separators: str, apart: str = "") -> bytes:
    return bytes(
        0 if chr(b) in separators else 2 if chr(b) in apart else 1 for b in range(256)
    )


# Tokenization lookup tables: a word is a maximal run of bytes of the same non-zero class.
SPLIT_ON_WHITESPACE = _build_byte_classes(string.whitespace)
SPLIT_ON_PUNCTUATION = _build_byte_classes(string.whitespace, apart=string.punctuation)

# The increment and the multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


class TokenizedTexts:
    """The words in a batch of non-null texts, indexed consecutively across the batch.

    ``bounds[t]`` is the index of the first word of text ``t``, ``counts[t]`` is its word count, and
    ``owner[w]`` is the index of the text containing word ``w``. With ``fold``, words that differ
    only in case or Unicode normalization form have equal ``hashes``.
    """

    def __init__(
        self,
        texts: pa.Array,
        byte_classes: bytes = SPLIT_ON_WHITESPACE,
        fold: bool = False,
    ):
        self._fold = fold
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b"\n"
        )
        self.text_starts = prefix_sums(pc.binary_length(terminated_texts).to_numpy())
        content = terminated_texts.buffers()[2].to_pybytes()[: self.text_starts[-1]]
        self.bytes = np.frombuffer(content, np.uint8)
        self._classes = np.frombuffer(content.translate(byte_classes), np.uint8)
        transitions = np.flatnonzero(np.diff(self._classes, prepend=np.uint8(0)) != 0)
        start_indices = np.flatnonzero(self._classes[transitions] != 0)
        self._starts = transitions[start_indices]
        self._ends = transitions[start_indices + 1]
        self.bounds = np.searchsorted(self._starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        offsets = prefix_sums(self._ends - self._starts)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.bytes[self._classes != 0]),
        ]
        words = pa.Array.from_buffers(pa.large_string(), len(self.owner), buffers)
        return words.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        """Each word's index in the vocabulary."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def hashes(self) -> np.ndarray:
        """Each word's unsigned 64-bit hash."""
        vocab = self.vocabulary
        if self._fold:
            vocab = pc.utf8_lower(pc.utf8_normalize(vocab, "NFKD"))
        encoded = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(vocab))[
            self.codes
        ]

    @cached_property
    def line_bounds(self) -> np.ndarray:
        """The index of the first word of each non-blank line, followed by the total word count."""
        newline_offsets = np.flatnonzero(self.bytes == ord("\n"))
        return np.union1d(np.searchsorted(self._starts, newline_offsets), [0])

    @cached_property
    def paragraph_bounds(self) -> np.ndarray:
        """Like ``line_bounds``, for paragraphs delimited by blank lines or text boundaries."""
        next_word_indices = np.searchsorted(
            self._starts, np.flatnonzero(self.bytes == ord("\n"))
        )
        return np.union1d(
            next_word_indices[1:][np.diff(next_word_indices) == 0], self.bounds
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start indices of the ``size``-word windows that fit within a single text."""
        end_text_indices = self.owner[size - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_indices)] == end_text_indices)

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash each sliding window of ``size`` words; hashes are valid only at ``window_starts``."""
        windows = np.full(max(len(self.owner) - size + 1, 0), size, np.uint64)
        for offset in range(size):
            windows *= _STEP
            windows += self.hashes[offset : offset + len(windows)]
        return mix64(windows)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(prefix_sums(values)[self.bounds])
