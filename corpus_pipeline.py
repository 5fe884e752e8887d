"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the standard corpus
tables. Every stage except the last preserves its input columns. All stages accept an empty
DataFrame, and no row is dropped because of a null ``doc_id``, ``lang``, ``source`` or ``n_chars``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.llm.frames import transform_preserving_columns
from medlattice.llm.jaccard_join import drop_near_duplicates
from medlattice.llm.mixing import mix_sources, apply_mix
from medlattice.llm.plans import MIX_CONFIG, pack_documents, read_trusted_documents
from medlattice.llm.quality_rules import score_quality
from medlattice.llm.repeats import deduplicate_substrings
from medlattice.llm.tables import read_table
from medlattice.scratch import self_cleaning


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows are either all kept or all dropped.
    """
    trusted_docs = read_trusted_documents(spark, sf_dir)
    return transform_preserving_columns(
        docs, ["text"], lambda df: score_quality(df, trusted_docs).filter("kept")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier lines and passages, and drop documents left blank as a result."""
    should_keep = (F.col("n_removed_words") == 0) | F.col("text").rlike(r"\S")
    deduplicated_docs = transform_preserving_columns(
        docs,
        ["doc_id", "text"],
        lambda df: deduplicate_substrings(df).filter(should_keep),
    )
    return _with_char_count(deduplicated_docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the mix, excluding texts with no words."""
    input_columns = ["doc_id", "source", "text"]
    mixed_docs = transform_preserving_columns(
        docs, input_columns, lambda df: apply_mix(mix_sources(df, **MIX_CONFIG))
    )
    return _with_char_count(mixed_docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and packed position of each chunk of each row.

    A null text is encoded as just the end token.
    """
    return pack_documents(docs, keep_ids=True)


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = self_cleaning(stage)(spark, docs, sf_dir)
    return docs
