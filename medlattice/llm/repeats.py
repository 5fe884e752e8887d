"""Deduplicate lines and passages by grouping on the digests of normalised text units.

Lines are the natural units, but a copied passage often starts and ends mid-line, so every sliding
window (50 words by default) is a unit too. Hashing all windows would shuffle one row per word.
Instead, adjacent windows with the same minimum n-gram, their anchor (winnowing; Schleimer,
Wilkerson and Aiken, 2003), are first hashed together as one segment. Equal windows have equal
anchors, so only distinct segments that share an anchor need a second, per-window pass.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from medlattice.llm.frames import (
    WORD_PATTERN,
    with_derived_columns,
    with_lookup_columns,
    sanitized_text,
)
from medlattice.llm.words import TokenizedTexts
from medlattice.llm.workers import map_chunks, ranges, make_text_udf
from medlattice.operators.joins import skew_join
from medlattice.scratch import materialize, self_cleaning

# A unit's location: its document key, the offset of its first word, and its word count.
_LOCATION_COLUMNS = ("doc_id", "hash", "first", "count")
# Units of one kind in a chunk: start offsets, word counts and optional anchors.
_Units = tuple[np.ndarray, np.ndarray, np.ndarray | None]

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_CLEANED_TYPE = pa.struct(
    {"text": pa.string(), "removed": _SPANS_TYPE, "n_words": pa.int64()}
)
_CLEANED_SCHEMA = (
    "text string, removed array<struct<start long, end long>>, n_words long"
)


def deduplicate_substrings(
    docs: DataFrame, line_words: int = 20, passage_words: int = 50
) -> DataFrame:
    """Remove from ``text`` every unit that also occurs earlier in the corpus.

    Units are all non-blank lines, paragraphs and texts, and all windows of ``passage_words``
    words. They are compared by their words, ignoring case, Unicode form and whitespace.
    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the text.

    Two unrelated texts may share a heading by chance. If a unit shorter than ``line_words`` words
    occurs in exactly two distinct texts, the later text also keeps one occurrence, unless the unit
    is its entire content. In three or more texts it is boilerplate, and only the earliest is kept.

    Adds ``removed``, the deleted ``[start, end)`` spans in code points of the original text, and
    ``n_removed_words``. Text outside the spans is preserved. Null and empty texts are unchanged,
    and a fully duplicated text becomes empty. Rows with equal ``doc_id`` and text count as one
    document and get the same result; different texts with the same id are ordered by hash.
    """
    if min(line_words, passage_words) < 1:
        raise ValueError("a unit has at least one word")
    remove_units_udf = make_text_udf(
        docs.sparkSession, _remove_units_batch, _CLEANED_SCHEMA
    )

    def build_output_columns(cleaned: Column) -> dict[str, Column]:
        return {
            "text": F.coalesce(cleaned.text, F.col("text")),
            "removed": cleaned.removed,
            "n_removed_words": cleaned.n_words,
        }

    duplicates = _find_duplicates_by_document(docs, line_words, passage_words)
    annotated = with_lookup_columns(
        docs, _document_key(), duplicates, lambda entry: {"removed": entry.units}
    )
    return with_derived_columns(
        annotated,
        remove_units_udf(F.when(F.isnotnull("removed"), sanitized_text()), "removed"),
        build_output_columns,
    )


def _document_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")
    )


@self_cleaning
def _find_duplicates_by_document(
    docs: DataFrame, line_words: int, passage_words: int
) -> DataFrame:
    """Return, per document, the word ranges of the ``units`` that duplicate an earlier one."""
    texts = docs.select(_document_key().alias("key"), sanitized_text().alias("text"))
    matches = _find_duplicate_lines_and_segments(texts, line_words, passage_words)
    candidate_texts = skew_join(
        texts, _group_by_document(matches.filter("doubtful")), "key"
    )
    windows = _hash_units(
        candidate_texts, partial(_extract_windows, passage_words=passage_words)
    )
    duplicates = matches.filter("NOT doubtful").drop("doubtful")
    return _group_by_document(
        duplicates.union(
            _find_later_occurrences(windows, _group_by_digest(windows)).select(
                *_LOCATION_COLUMNS
            )
        )
    )


@self_cleaning
def _find_duplicate_lines_and_segments(
    texts: DataFrame, line_words: int, passage_words: int
) -> DataFrame:
    """Return duplicate units, plus possible partial duplicates flagged as ``doubtful``."""
    units = _hash_units(
        texts, partial(_extract_lines_and_segments, passage_words=passage_words)
    )
    groups = materialize(_group_by_digest(units))
    segments = groups.filter(F.col("anchor").isNotNull()).select(
        "anchor", "earliest.*", "count"
    )
    shared_anchors = segments.groupBy("anchor").count().filter(F.col("count") > 1)
    candidates = skew_join(segments, shared_anchors, "anchor", "left_semi").select(
        *_LOCATION_COLUMNS, F.lit(True)
    )
    duplicates = _drop_chance_matches(
        materialize(_find_later_occurrences(units, groups)), line_words
    )
    return duplicates.select(*_LOCATION_COLUMNS, F.lit(False).alias("doubtful")).union(
        candidates
    )


def _drop_chance_matches(duplicates: DataFrame, line_words: int) -> DataFrame:
    """Exclude a short unit's first occurrence in the later text if only two texts contain it."""
    short_matches = duplicates.filter(
        (F.col("count") < line_words) & F.col("elsewhere")
    )
    match_groups = short_matches.groupBy("digest").agg(
        F.min(_occurrence_sort_key()).alias("spared"),
        (F.min("hash") == F.max("hash")).alias("alone"),
    )
    joined = skew_join(
        duplicates, match_groups.filter("alone").drop("alone"), "digest", "left"
    )
    return joined.filter(
        F.col("whole") | ~_occurrence_sort_key().eqNullSafe(F.col("spared"))
    )


def _occurrence_sort_key() -> Column:
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "hash", "first"
    )


def _group_by_digest(units: DataFrame) -> DataFrame:
    """Return the earliest occurrence and occurrence count for each digest.

    Uses an aggregate rather than a window so each task first reduces a frequent unit to one row.
    """
    by_content = units.groupBy("digest", "anchor", "count")
    return by_content.agg(
        F.min(_occurrence_sort_key()).alias("earliest"), F.count("*").alias("size")
    )


def _find_later_occurrences(units: DataFrame, groups: DataFrame) -> DataFrame:
    """Return duplicates of earlier units, flagged ``elsewhere`` if the first is in another text."""
    duplicate_groups = groups.filter(F.col("size") > 1).select("digest", "earliest")
    duplicates = skew_join(units, duplicate_groups, "digest").filter(
        _occurrence_sort_key() != F.col("earliest")
    )
    is_cross_text = F.col("hash") != F.col("earliest.hash")
    return duplicates.select(
        *_LOCATION_COLUMNS, "digest", "whole", is_cross_text.alias("elsewhere")
    )


def _group_by_document(units: DataFrame) -> DataFrame:
    word_ranges = F.collect_set(F.struct("first", "count")).alias("units")
    return units.groupBy(F.struct("doc_id", "hash").alias("key")).agg(word_ranges)


def _hash_units(
    texts: DataFrame,
    extract_units: Callable[[TokenizedTexts, pa.RecordBatch], Iterator[_Units]],
) -> DataFrame:
    """Return one row per extracted unit, with the 128-bit digest of its normalised words."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = TokenizedTexts(batch["text"], fold=True)
            hashes = memoryview(words.hashes)
            for kind, (starts, counts, anchors) in enumerate(
                extract_units(words, batch)
            ):
                spans = zip(starts.tolist(), (starts + counts).tolist(), strict=True)
                digests = [
                    xxh3_128_digest(hashes[start:stop], kind) for start, stop in spans
                ]
                text_indices = words.owner[starts]
                key_columns = batch["key"].take(text_indices).flatten()
                location_columns = [
                    *key_columns,
                    starts - words.bounds[text_indices],
                    counts,
                ]
                anchors = (
                    pa.nulls(len(starts), pa.int64()) if anchors is None else anchors
                )
                is_whole_text = counts == words.counts[text_indices]
                columns = [
                    *location_columns,
                    anchors,
                    pa.array(digests, pa.binary()),
                    is_whole_text,
                ]
                yield pa.record_batch(
                    columns, [*_LOCATION_COLUMNS, "anchor", "digest", "whole"]
                )

    long_fields = ", ".join(f"{name} long" for name in (*_LOCATION_COLUMNS, "anchor"))
    return materialize(
        map_chunks(texts, hash_batches, f"{long_fields}, digest binary, whole boolean")
    )


def _extract_lines_and_paragraphs(words: TokenizedTexts, passage_words: int) -> _Units:
    """Return all lines, plus paragraphs and texts not covered by a single line or by windows."""
    starts = [words.line_bounds[:-1]]
    counts = [np.diff(words.line_bounds)]
    levels = (words.line_bounds, words.paragraph_bounds, words.bounds)
    for child_bounds, bounds in pairwise(levels):
        lengths = np.diff(bounds)
        child_counts = np.diff(np.searchsorted(child_bounds, bounds))
        selected = np.flatnonzero((child_counts > 1) & (lengths < passage_words))
        starts.append(bounds[selected])
        counts.append(lengths[selected])
    return np.concatenate(starts), np.concatenate(counts), None


def _extract_lines_and_segments(
    words: TokenizedTexts, _: pa.RecordBatch, passage_words: int
) -> Iterator[_Units]:
    yield _extract_lines_and_paragraphs(words, passage_words)

    ngram_size = max(passage_words // 3, 1)
    ngram_hashes = words.window_hashes(ngram_size)
    # Pack the position into the low 32 bits to break ties and recover the minimum n-gram's index.
    sort_keys = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    starts = words.window_starts(passage_words)
    min_keys = _sliding_minimum(sort_keys, passage_words - ngram_size + 1)[starts]
    anchor_positions = (min_keys & 0xFFFFFFFF).astype(np.int64)
    anchor_changes = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    lengths = np.diff(anchor_changes, append=len(anchor_positions)) + passage_words - 1
    yield starts[anchor_changes], lengths, ngram_hashes[
        anchor_positions[anchor_changes]
    ].view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_windows(
    words: TokenizedTexts, batch: pa.RecordBatch, passage_words: int
) -> Iterator[_Units]:
    """Yield all sliding windows within the segments listed in the ``units`` column."""
    starts, counts = (field.to_numpy() for field in batch["units"].flatten().flatten())
    text_indices = pc.list_parent_indices(batch["units"]).to_numpy()
    window_starts = ranges(
        words.bounds[text_indices] + starts, counts - passage_words + 1
    )
    yield window_starts, np.full_like(window_starts, passage_words), None


def _remove_units_batch(texts: pa.Array, units: pa.ListArray) -> pa.StructArray:
    rows = zip(texts.to_pylist(), units, strict=True)
    cleaned = [
        _remove_units(text, text_units.values) if text else (None, [], 0)
        for text, text_units in rows
    ]
    return pa.array(cleaned, _CLEANED_TYPE)


def _remove_units(
    text: str, units: pa.StructArray
) -> tuple[str, list[tuple[int, int]], int]:
    """Return the text with ``units`` removed, the removed spans and the removed word count."""
    word_spans = [match.span() for match in re.finditer(WORD_PATTERN, text)] + [
        (len(text), len(text))
    ]
    starts, counts = (field.to_numpy() for field in units.flatten())
    start_counts, end_counts = (
        np.bincount(offsets, minlength=len(word_spans))
        for offsets in (starts, starts + counts)
    )
    removal_mask = np.cumsum(start_counts - end_counts) > 0
    removed_spans, output_parts, position = [], [], 0
    for start_word, stop_word in (
        np.flatnonzero(np.diff(removal_mask, prepend=False)).reshape(-1, 2).tolist()
    ):
        start = word_spans[start_word][0]
        end = word_spans[stop_word][0]
        prev_word_end = word_spans[start_word - 1][1]
        last_word_end = word_spans[stop_word - 1][1]
        # Remove trailing whitespace with the words, unless that would merge two lines.
        if (
            start_word
            and "\n" in text[last_word_end:end]
            and "\n" not in text[prev_word_end:start]
        ):
            start, end = prev_word_end, last_word_end
        output_parts.append(text[position:start])
        removed_spans.append((start, end))
        position = end
    return (
        "".join([*output_parts, text[position:]]),
        removed_spans,
        int(removal_mask.sum()),
    )
