"""Quality filter that flags documents more similar to the raw corpus than to trusted text.

Both corpora are modelled as multinomials over hashed unigrams and bigrams, as in data selection by
importance resampling (Xie et al., 2023), but documents are selected by a fixed threshold instead
of random sampling. No text is shuffled, and the model has a fixed size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.llm.frames import with_derived_columns, sanitized_text
from medlattice.llm.text_statistics import text_counts
from medlattice.llm.words import SPLIT_ON_PUNCTUATION, TokenizedTexts
from medlattice.llm.workers import map_chunks, make_text_udf

NUM_BUCKETS = 1 << 18
# Pseudocount added to every bucket so that rare n-grams have a log ratio near zero.
SMOOTHING = 5.0
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    threshold: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Add the ``REPORTED_COUNTS`` columns, ``base_failed``, ``log_ratio`` and the ``kept`` flag.

    ``base_failed`` flags texts with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` of their words in repeated trigrams (see ``text_counts``). ``log_ratio``
    is the mean log ratio of each n-gram's probability in ``trusted`` to its probability in
    ``docs``. ``kept`` is true if a document passes the base rules and its ratio is at least
    ``threshold``. Ordinary text scores near 0; the default rejects a text whose typical n-gram is
    about 20% less frequent in trusted text.

    Null and empty texts have ratio 0 and fail the length check. Without trusted text, all ratios
    are 0. Duplicate rows each contribute to the corpus counts and get identical results.
    """
    spark = docs.sparkSession
    ratios = log_ratios(
        ngram_counts(trusted, num_buckets), ngram_counts(docs, num_buckets)
    )
    broadcast_ratios = spark.sparkContext.broadcast(ratios)

    def mean_log_ratio(texts: pa.Array) -> pa.Array:
        text_indices, bucket_ids = _hash_ngrams(texts, num_buckets)
        sums = np.bincount(text_indices, broadcast_ratios.value[bucket_ids], len(texts))
        return pa.array(
            sums / np.bincount(text_indices, minlength=len(texts)).clip(min=1)
        )

    def build_output_columns(metrics: Column) -> dict[str, Column]:
        counts = metrics.counts
        is_repetitive = (
            100 * counts.n_repeat_words > max_repeat_percent * counts.n_words
        )
        base_failed = (counts.n_words < min_words) | is_repetitive
        return {
            **{name: counts[name] for name in REPORTED_COUNTS},
            "base_failed": base_failed,
            "kept": ~base_failed & (metrics.log_ratio >= threshold),
            "log_ratio": metrics.log_ratio,
        }

    log_ratio = make_text_udf(spark, mean_log_ratio, "double")(sanitized_text())
    metrics_struct = F.struct(
        text_counts(spark).alias("counts"), log_ratio.alias("log_ratio")
    )
    return with_derived_columns(docs, metrics_struct, build_output_columns)


def ngram_counts(docs: DataFrame, num_buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Only per-task totals are shuffled."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_buckets, np.int64)
        for batch in batches:
            totals += np.bincount(
                _hash_ngrams(batch["text"], num_buckets)[1], minlength=num_buckets
            )
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "ngrams": totals[nonempty_buckets]}
        )

    partial_counts = map_chunks(
        docs.select(sanitized_text().alias("text")),
        count_partition,
        "bucket long, ngrams long",
    )
    bucket_totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["ngrams"].to_numpy()
    return counts


def log_ratios(trusted_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the per-bucket log ratio of the two multinomials, with equal additive smoothing."""
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((trusted_counts + SMOOTHING) / (expected_counts + SMOOTHING))


def _hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's text index and bucket. Tokens keep case and include punctuation."""
    tokens = TokenizedTexts(texts, SPLIT_ON_PUNCTUATION)
    bigram_starts = tokens.window_starts(2)
    hashes = np.concatenate([tokens.hashes, tokens.window_hashes(2)[bigram_starts]])
    text_indices = np.concatenate([tokens.owner, tokens.owner[bigram_starts]])
    return text_indices, ((hashes >> 32) * num_buckets >> 32).astype(np.int64)
