"""Score toxicity by comparing how well two Zstandard dictionaries compress a text's windows.

Toxic documents consist mostly of non-toxic words, so training on frequency alone produces nearly
identical dictionaries. Training is contrastive instead: the toxic dictionary gets the words that
distinguish toxic documents. Both dictionaries also get similarly spelled non-toxic words, so that
accidental matches cancel out and only toxic wording reduces a window's compressed size.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.llm.frames import with_derived_columns, sanitized_text
from medlattice.llm.labels import labelled_sample
from medlattice.llm.workers import to_list_array, make_text_udf
from medlattice.operators.joins import skew_join
from medlattice.scratch import Snapshot, materialize, scratch_scope

SAMPLE_ROWS = 10_000
WINDOW_WORDS = 8
# Maximum number of words per class in a dictionary.
DICTIONARY_WORDS = 3000
# Calibration tries window thresholds from 1 to this many bytes saved.
MAX_SAVING = 8

_MIN_MATCH_LENGTH = 6
_STEM_LENGTHS = range(4, 11)
# A stem is redundant if a single more frequent stem co-occurs in this fraction of its documents.
_REDUNDANCY_THRESHOLD = 0.85
_UNRELATED_DOCUMENTS = 4
# Zstandard only compresses a short window if that saves several bytes; this padding ensures it.
_PADDING = bytes(32)
# Roughly one in this many windows is flagged by chance.
_BASELINE_WINDOWS = 64


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, a bytes-saved threshold and logistic weights for ``_window_features``."""

    toxic: bytes
    ordinary: bytes
    threshold: int = 1
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_windows``, ``n_toxic_windows`` and ``score``, the probability of being toxic.

        The score depends only on the text and requires no shuffle. Null and empty texts have no
        windows and score the same as any text with no toxic windows. All input rows and columns
        are preserved, including duplicate rows.
        """

        def build_score_columns(counts: Column) -> dict[str, Column]:
            terms = zip(
                _window_features(counts, self.threshold), self.weights, strict=True
            )
            log_odds = sum(feature * weight for feature, weight in terms)
            return {
                "n_windows": counts[0],
                "n_toxic_windows": counts[self.threshold],
                "score": 1 / (1 + F.exp(-log_odds)),
            }

        return with_derived_columns(docs, self.window_counts(docs), build_score_columns)

    def window_counts(self, docs: DataFrame) -> Column:
        """Return an array of window counts: the total, then those saving >= 1, 2, ... bytes."""
        return make_text_udf(docs.sparkSession, self._count_windows, "array<long>")(
            _normalized_text()
        )

    def _count_windows(self, texts: pa.Array) -> pa.ListArray:
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        histograms = np.zeros((len(texts), MAX_SAVING + 1), np.int64)
        for histogram, text in zip(
            histograms, texts.cast(pa.binary()).to_pylist(), strict=True
        ):
            words = text.split()
            windows = (
                b" %b %b" % (b" ".join(words[start : start + WINDOW_WORDS]), _PADDING)
                for start in range(0, len(words), WINDOW_WORDS)
            )
            bytes_saved = np.int64(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ]
            )
            histogram += np.bincount(
                bytes_saved.clip(0, MAX_SAVING), minlength=MAX_SAVING + 1
            )
        cumulative_counts = histograms[:, ::-1].cumsum(axis=1)[:, ::-1]
        return to_list_array(
            cumulative_counts.ravel(), np.full(len(texts), MAX_SAVING + 1)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` labelled documents (see ``labelled_sample``).

    The threshold and weights are calibrated on a held-out third of the sample, using dictionaries
    trained on the rest; the final dictionaries are trained on the full sample. Duplicate texts
    count once. If no feature separates the classes, all texts get the same score, which is 0.5
    when there are no labels.
    """
    labelled_docs = labelled_sample(docs, labels, label, sample_rows)
    with scratch_scope():
        deduplicated = labelled_docs.select(
            _normalized_text().alias("text"), "label"
        ).distinct()
        sample = materialize(deduplicated.withColumn("document", F.xxhash64("text")))
        is_holdout = F.pmod("document", F.lit(3)) == 0
        initial_model = _train_dictionaries(sample.filter(~is_holdout))
        threshold, weights = _calibrate(
            initial_model, sample.filter(is_holdout), sample_rows
        )
        return replace(
            _train_dictionaries(sample), threshold=threshold, weights=weights
        )


def _normalized_text() -> Column:
    return F.regexp_replace(F.lower(sanitized_text()), r"[^ \p{L}\p{M}\p{N}]+", " ")


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=_MIN_MATCH_LENGTH,
        search_log=5,
        hash_log=16,
        chain_log=16,
        window_log=18,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _train_dictionaries(sample: DataFrame) -> ToxicityModel:
    distinct_words = F.array_remove(F.array_distinct(F.split("text", " ")), "")
    # Near-duplicates usually share their minimum word hash (MinHash); unrelated texts rarely do.
    min_hash = F.array_min(F.transform(distinct_words, lambda word: F.xxhash64(word)))
    doc_words = sample.withColumn("family", min_hash).withColumn(
        "word", F.explode(distinct_words)
    )
    word_counts = Snapshot(
        doc_words.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.count("*").alias("total")
        ),
        toxic_share=(F.sum("toxic") + 1) / (F.sum("total") + 2),
    )
    toxic_candidates = _select_toxic_words(
        word_counts, doc_words.filter(F.col("label") == 1)
    )
    toxic_words = materialize(
        _select_most_frequent(
            word_counts.rows.join(toxic_candidates, "word", "left_semi"), "toxic"
        )
    )
    ordinary_words = word_counts.rows.filter(F.col("total") > F.col("toxic")).join(
        toxic_words, "word", "left_anti"
    )
    # Safe to broadcast: the substrings come from at most DICTIONARY_WORDS words.
    similar_words = _add_substrings(ordinary_words).join(
        F.broadcast(_add_substrings(toxic_words)), "fragment", "left_semi"
    )
    background = _build_dictionary_content(
        _select_most_frequent(similar_words.drop("fragment").distinct(), "total")
    )
    return ToxicityModel(
        toxic=_build_dictionary_content(toxic_words) + background, ordinary=background
    )


def _select_toxic_words(word_counts: Snapshot, toxic_doc_words: DataFrame) -> DataFrame:
    """Select words whose stem (prefix) is associated with toxic documents.

    Matching on stems includes rare inflections. A stem qualifies if its toxic rate is
    significantly above the base rate and it is not redundant with another stem.
    """
    base_rate = F.lit(word_counts.metrics["toxic_share"] or 0.5)
    padded_word = F.concat("word", F.lit(" "))
    prefixes = F.array_distinct(
        F.array(*(F.left(padded_word, F.lit(n)) for n in _STEM_LENGTHS))
    )
    word_stems = word_counts.rows.withColumn("stem", F.explode(prefixes))
    toxic_rate = F.sum("toxic") / F.sum("total")
    kl_divergence = toxic_rate * F.log(toxic_rate / base_rate) + F.coalesce(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    significant_stems = (
        word_stems.groupBy("stem")
        .agg(
            toxic_rate.alias("share"),
            (F.sum("total") * kl_divergence).alias("strength"),
        )
        .filter(F.col("share") >= (1 + base_rate) / 2)
        .filter(F.col("strength") >= 0.8 * F.log1p(F.lit(word_counts.count)))
    )
    best_stems = materialize(
        skew_join(word_stems, significant_stems, "stem")
        .groupBy("word")
        .agg(F.max(F.struct("strength", "stem")).alias("best"))
    )
    doc_stems = skew_join(toxic_doc_words, best_stems, "word").select(
        "document", "family", "best"
    )
    selected_stems = _drop_redundant_stems(materialize(doc_stems.distinct()))
    return best_stems.join(selected_stems, "best", "left_semi").select("word")


def _drop_redundant_stems(doc_stems: DataFrame) -> DataFrame:
    """Return the non-redundant stems (column ``best``) that occur in multiple toxic documents.

    Every word in a heavily duplicated toxic document looks toxic, but only because it co-occurs
    with the actual toxic term. A stem found in many unrelated documents is kept regardless of
    co-occurrence.
    """
    is_widespread = (
        F.count_distinct("family") >= _UNRELATED_DOCUMENTS + F.count("*") / 3
    )
    stem_counts = doc_stems.groupBy("best").agg(
        F.count("*").alias("count"), is_widespread.alias("spread")
    )
    recurring_stems = materialize(
        skew_join(doc_stems, stem_counts.filter(F.col("count") > 1), "best")
    )
    dominant_stems = recurring_stems.groupBy("document").agg(
        F.max(F.struct("count", "best")).best.alias("leader")
    )
    dominated_count = F.count_if((F.col("leader") != F.col("best")) & ~F.col("spread"))
    stem_pairs = recurring_stems.join(dominant_stems, "document").groupBy(
        "best", "leader"
    )
    redundancy = stem_pairs.agg((dominated_count / F.max("count")).alias("share"))
    max_redundancy = redundancy.groupBy("best").agg(F.max("share").alias("share"))
    return max_redundancy.filter(F.col("share") < _REDUNDANCY_THRESHOLD)


def _select_most_frequent(words: DataFrame, count_col: str) -> DataFrame:
    eligible_words = words.filter(F.length("word") <= 64)
    return eligible_words.orderBy(F.desc(count_col), "word").limit(DICTIONARY_WORDS)


def _add_substrings(words: DataFrame) -> DataFrame:
    """Explode each space-padded word into its substrings of ``_MIN_MATCH_LENGTH`` bytes."""
    padded = words.withColumn(
        "spaced", F.concat(F.lit(" "), "word", F.lit(" ")).cast("binary")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("spaced") - _MIN_MATCH_LENGTH + 1, F.lit(1))
    )
    fragment = F.substring("spaced", F.col("start"), _MIN_MATCH_LENGTH).alias(
        "fragment"
    )
    return padded.withColumn("start", F.explode(starts)).select(
        *words.columns, fragment
    )


def _build_dictionary_content(words: DataFrame) -> bytes:
    """Join words with byte 0x01, which never occurs in a window, so no match spans two entries."""
    entries = sorted(f" {row.word} \x01".encode() for row in words.collect())
    return b"".join([b"\x01" * 16, *entries, b"\x01" * 16])


def _window_features(counts: Column, threshold: int) -> list[Column]:
    """Return the intercept term and the log-scaled count and density of flagged windows."""
    flagged_count = counts[threshold]
    density = _BASELINE_WINDOWS * flagged_count / F.greatest(counts[0], F.lit(1))
    return [F.lit(1.0), F.log1p(flagged_count), F.log1p(density)]


def _calibrate(
    model: ToxicityModel, holdout_df: DataFrame, sample_rows: int
) -> tuple[int, tuple[float, ...]]:
    """Return the window threshold and weights with the lowest loss on the holdout set."""
    thresholds = range(1, MAX_SAVING + 1)
    counts_df = holdout_df.select(
        "document", "label", model.window_counts(holdout_df).alias("counts")
    )
    features_col = F.array(
        *(
            F.array(*_window_features(counts_df.counts, threshold))
            for threshold in thresholds
        )
    )
    features_df = counts_df.select("document", "label", features_col.alias("evidence"))
    rows = (
        materialize(features_df)
        .orderBy("document", "label")
        .limit(sample_rows)
        .collect()
    )
    labels = np.float64([row.label for row in rows])
    features = np.float64([row.evidence for row in rows]).reshape(
        -1, MAX_SAVING, len(model.weights)
    )
    fits = {
        threshold: _fit_logistic_regression(features[:, threshold - 1], labels)
        for threshold in thresholds
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return best_threshold, tuple(fits[best_threshold][1].tolist())


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty=0.1
) -> tuple[float, np.ndarray]:
    """Return the minimum L2-penalised log loss and weights. Only the intercept may be negative."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + l2_penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - l2_penalty * weights
        )
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        if compute_loss(weights) - compute_loss(weights + step) < 1e-9:
            break
        weights = weights + step
    is_feasible = np.append(True, weights[1:] >= 0)
    return (
        (compute_loss(weights), weights)
        if is_feasible.all()
        else _fit_logistic_regression(features * is_feasible, labels)
    )
