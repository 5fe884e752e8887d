"""Exact per-text counts used by the quality rules and models."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from medlattice.llm.frames import sanitized_text
from medlattice.llm.words import TokenizedTexts
from medlattice.llm.workers import to_struct_array, make_text_udf

# Maps each character count field to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_sentence_ends": ".?!",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_echoed_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)


def text_counts(spark: SparkSession) -> Column:
    """Return a struct of ``COUNT_FIELDS`` for the ``text`` column, all 0 if it is null or empty.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_echoed_words`` counts words equal to the previous word, and ``n_repeat_words`` counts words
    in a trigram that occurs more than once in the text. Blank lines are ignored, and
    ``n_dup_lines`` counts lines equal to an earlier one.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_FIELDS)
    return make_text_udf(spark, _compute_counts, schema)(sanitized_text())


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts)
    text_word_codes = _factorize_pairs(words.owner, words.codes)
    # Codes are assigned in order of first appearance, so a new word raises the running maximum.
    is_new = np.diff(np.maximum.accumulate(text_word_codes), prepend=-1)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return to_struct_array(
        n_words=words.counts,
        word_chars=words.per_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        n_distinct_words=words.per_text(is_new),
        n_echoed_words=words.per_text(np.diff(text_word_codes, prepend=-1) == 0),
        n_repeat_words=words.per_text(_repeated_trigram_mask(words, text_word_codes)),
        n_lines=np.int64([len(lines) for lines in lines_per_text]),
        n_dup_lines=np.int64(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        **{
            name: _count_characters(words, characters)
            for name, characters in _CHARACTER_CLASSES.items()
        },
    )


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign each distinct pair an integer code in order of first appearance."""
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _repeated_trigram_mask(
    words: TokenizedTexts, text_word_codes: np.ndarray
) -> np.ndarray:
    starts = words.window_starts(3)
    codes = text_word_codes[starts]
    for offset in range(3):
        if offset:
            codes = _factorize_pairs(codes, text_word_codes[starts + offset])
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        codes = codes[is_repeated]
    mask = np.zeros(len(text_word_codes), bool)
    mask[np.add.outer(starts, range(3))] = True
    return mask


def _count_characters(words: TokenizedTexts, characters: str) -> np.ndarray:
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    positions = np.flatnonzero(
        np.frombuffer(words.bytes.tobytes().translate(lookup_table), bool)
    )
    return np.diff(np.searchsorted(positions, words.text_starts))
