"""Selection of labelled documents for model training.

The ``label`` column of a ``labels`` table holds 0 or 1. Null ids and labels are ignored. An id with
multiple labels is resolved by majority vote and dropped on a tie.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.llm.frames import sanitized_text
from medlattice.operators.joins import skew_join
from medlattice.scratch import materialize

# Maximum rows in a Bloom filter, 64 bits each. A million ids give a false positive rate of 1 in 70.
BLOOM_FILTER_ROWS = 1 << 20


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, sample_rows: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for at most ``sample_rows`` labelled ids, sampled by hash.

    The sample size is bounded, so the ids can be broadcast to avoid shuffling any text.
    """
    sampled_labels = (
        _get_majority_labels(labels, label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.withColumn("text", sanitized_text())


def filter_positive_documents(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    bloom_filter_rows: int = BLOOM_FILTER_ROWS,
) -> DataFrame:
    """Return ``(doc_id, text)`` for every row whose id is labelled 1, with no row limit.

    A Bloom filter on the positive ids removes most other rows. Its false positives are identified
    by id alone and used to build a second filter. Only texts that pass both filters are ambiguous
    and need to be shuffled for an exact join.
    """
    ids = materialize(
        _get_majority_labels(labels, label).filter(F.col("label") == 1).select("doc_id")
    )
    candidates, _ = split_by_bloom_filter(
        docs.select("doc_id", "text"), ids, bloom_filter_rows
    )
    false_positives = materialize(
        skew_join(candidates.select("doc_id"), ids, "doc_id", "left_anti")
    )
    ambiguous, confirmed = split_by_bloom_filter(
        candidates, false_positives, bloom_filter_rows
    )
    return confirmed.union(skew_join(ambiguous, ids, "doc_id", "left_semi"))


def split_by_bloom_filter(
    docs: DataFrame, ids: DataFrame, rows: int = BLOOM_FILTER_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` is possibly in ``ids`` and those definitely not.

    Each id, including null, sets one bit in a broadcast table of at most ``rows`` longs.
    """
    hash_expr = "xxhash64(cast(doc_id AS long))"
    slot = F.expr(f"pmod({hash_expr} >> 6, {rows})")
    bit = F.expr(f"shiftleft(1L, {hash_expr} & 63)")
    bloom_filter = F.broadcast(
        ids.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    )
    is_bit_set = (slot == bloom_filter.slot) & (bloom_filter.bits.bitwiseAND(bit) != 0)
    return docs.join(bloom_filter, is_bit_set, "left_semi"), docs.join(
        bloom_filter, is_bit_set, "left_anti"
    )


def _get_majority_labels(labels: DataFrame, label: str) -> DataFrame:
    return (
        labels.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col(label).cast("double")).alias("share"))
        .filter(F.col("share") != 0.5)
        .select("doc_id", (F.col("share") > 0.5).cast("int").alias("label"))
    )
