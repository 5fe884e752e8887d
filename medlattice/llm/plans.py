"""Pipelines that run the corpus operators with production settings on a directory of standard tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.llm.jaccard_join import with_components
from medlattice.llm.labels import filter_positive_documents
from medlattice.llm.licenses import SHORT_NOTICES, scan_licenses
from medlattice.llm.mixing import mix_sources, word_count
from medlattice.llm.packing import pack_pieces
from medlattice.llm.partenum import Similarity
from medlattice.llm.quality_rules import REPORTED_COUNTS, score_quality
from medlattice.llm.repeats import deduplicate_substrings
from medlattice.llm.rule_ensemble import fit_rule_ensemble
from medlattice.llm.tables import read_table
from medlattice.llm.tokens import tokenize_and_split
from medlattice.llm.toxicity import fit_toxicity
from medlattice.scratch import materialize

MIX_CONFIG = {"weights": (3, 1, 2), "share": 1.5, "max_epochs": 2}
SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
# Minimum score at which a classifier predicts label 1.
DECISION_THRESHOLD = 0.7


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents with a positive quality label."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return filter_positive_documents(docs, labels, "quality")


def pack_documents(
    docs: DataFrame, keep_ids: bool, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(
        docs,
        tokenizer_path,
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
        by_word=True,
        keep_ids=keep_ids,
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with previously seen lines and passages removed, plus the removed spans."""
    return deduplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences and the positions of the three most common short notices."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    short_matches = F.filter("matches", lambda match: match.notice < len(SHORT_NOTICES))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(short_matches).cast("long").alias("n_base"),
        F.array_min(short_matches.start).alias("first_word"),
        F.array_max(short_matches.start).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(short_matches.label)), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, folds=3)
    scored = fit_toxicity(docs, labels.filter(~held_out)).score(docs)
    return scored.select(*_prediction_columns(held_out), "n_windows", "n_toxic_windows")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a quarter of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(2, folds=4)
    scored = fit_rule_ensemble(docs, labels.filter(~held_out)).score(docs)
    return scored.select(*_prediction_columns(held_out))


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def _prediction_columns(held_out: Column) -> list[Column | str]:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    mix = mix_sources(sizes, size=F.col("size"), **MIX_CONFIG)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, along with the underlying metrics."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, read_trusted_documents(spark, data_dir))
    return scored.select("doc_id", *REPORTED_COUNTS, "base_failed", "kept", "log_ratio")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components at 90% Jaccard similarity on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    components = with_components(docs, Similarity(shingle_words=3, percent=90))
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in the packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), keep_ids=False)
