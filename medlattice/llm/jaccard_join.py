"""Near-duplicate clustering using an exact n-gram Jaccard self-join (no false negatives).

1. Emit PartEnum signatures for each text and drop those that occur in only one text.
2. Apply prefix filtering: each text keeps only as many of its rarest shared signatures as required.
   As a result, boilerplate generates no candidates and most texts keep no signatures.
3. Cluster the texts connected by the remaining signatures. Each cluster is verified in bounded-size
   tiles (``medlattice.llm.verification``), without materializing its candidate pairs.

Shingles are compared by 64-bit hash, and whole texts by 128-bit hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlattice.llm.frames import (
    WORD_PATTERN,
    with_lookup_columns,
    unique_column_name,
    text_hash_key,
    sanitized_text,
)
from medlattice.llm.groups import linked_groups
from medlattice.llm.partenum import PARTS, SECTION_PARTITIONS, Similarity
from medlattice.llm.verification import (
    BLOCK_BYTES,
    verified_groups,
    count_verified_links,
)
from medlattice.llm.workers import map_chunks, make_text_udf
from medlattice.operators.joins import skew_join
from medlattice.scratch import materialize, self_cleaning

NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=5, percent=80)


def with_components(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size`` (in rows).

    ``component_id`` is the smallest ``doc_id`` in the row's connected component; it is null only if
    all ids in the component are null. The similarity threshold is inclusive. Null texts and texts
    without words are never linked. Every row counts as a document, even if its id is duplicated.
    """

    def count_shingles(texts: pa.Array) -> pa.Array:
        return similarity.shingle_sets(texts).value_lengths().cast(pa.int64())

    def build_columns(group: Column) -> dict[str, Column]:
        return {
            "component_id": F.coalesce(group.first.doc_id, F.col("doc_id")),
            "component_size": F.coalesce(group.size, F.lit(1)),
        }

    shingle_count = make_text_udf(docs.sparkSession, count_shingles, "long")(
        sanitized_text()
    )
    groups = _find_duplicate_groups(docs, similarity, block_bytes)
    return with_lookup_columns(
        docs.withColumn("n_shingles", shingle_count),
        text_hash_key(),
        groups,
        build_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each connected component.

    Ties are broken by row hash, and identical rows are deduplicated. Rows without words are never
    linked, so all of them are kept. The schema is unchanged.
    """
    groups = _find_duplicate_groups(docs, similarity, block_bytes)
    ties_col = unique_column_name(docs, "_ties")

    def build_columns(group: Column) -> dict[str, Column]:
        is_first = group.first.doc_id.eqNullSafe(F.col("doc_id")) & group.holds_first
        return {
            ties_col: F.when(group.isNull(), 1)
            .when(is_first, group.first.rows)
            .otherwise(0)
        }

    annotated = with_lookup_columns(docs, text_hash_key(), groups, build_columns)
    deduplicated = annotated.filter(F.col(ties_col) == 1)
    if not groups.filter(F.col("first.rows") > 1).isEmpty():
        tiebreak_window = Window.partitionBy(text_hash_key()).orderBy(
            F.xxhash64(F.to_json(F.struct("*")))
        )
        ranked_ties = annotated.filter(F.col(ties_col) > 1).withColumn(
            ties_col, F.row_number().over(tiebreak_window)
        )
        deduplicated = deduplicated.union(ranked_ties.filter(F.col(ties_col) == 1))
    return deduplicated.drop(ties_col)


def with_link_counts(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_links``, the number of other rows each row links to directly, including exact duplicates.

    Null texts and texts without words have no links. Unlike finding components, this requires an
    all-pairs comparison of the distinct texts in each near-duplicate cluster.
    """
    counts = _count_links(docs, similarity, block_bytes)
    return with_lookup_columns(
        docs,
        text_hash_key(),
        counts,
        lambda row: {"n_links": F.zeroifnull(row.n_links)},
    )


def _filter_texts_with_words(docs: DataFrame) -> DataFrame:
    non_blank = docs.filter(F.col("text").rlike(WORD_PATTERN))
    return non_blank.select(
        "doc_id", text_hash_key().alias("key"), sanitized_text().alias("text")
    )


@self_cleaning
def _count_links(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    texts = _filter_texts_with_words(docs)
    copy_counts = materialize(texts.groupBy("key").agg(F.count("*").alias("copies")))
    candidates = _find_candidates(
        texts, _select_required_signatures(texts, similarity)
    ).join(copy_counts, "key")
    link_counts = copy_counts.join(
        count_verified_links(candidates, similarity, block_bytes), "key", "left"
    )
    totals = link_counts.selectExpr("key", "copies - 1 + coalesce(links, 0) AS n_links")
    return totals.filter(F.col("n_links") > 0)


@self_cleaning
def _find_duplicate_groups(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return ``(key, size, first, holds_first)`` for each text in a component with multiple rows."""
    texts = _filter_texts_with_words(docs)
    candidates = _find_candidates(texts, _select_required_signatures(texts, similarity))
    labels = verified_groups(candidates, similarity, block_bytes)

    copy_counts = texts.groupBy("key", "doc_id").agg(F.count("*").alias("rows"))
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "rows"
    )
    exact_groups = copy_counts.groupBy("key").agg(
        F.sum("rows").alias("size"), F.min(sort_key).alias("first")
    )
    is_isolated = F.col("label").isNull()
    members = materialize(
        exact_groups.join(labels, "key", "left")
        .filter(~is_isolated | (F.col("size") > 1))
        .withColumn(
            "component",
            F.struct("label", F.when(is_isolated, F.col("key")).alias("key")),
        )
    )
    components = members.groupBy("component").agg(
        F.sum("size").alias("size"), F.min("first").alias("first")
    )
    members_with_stats = skew_join(
        members.select("key", "component"), components, "component"
    )
    return members_with_stats.selectExpr(
        "key", "size", "first", "first.key = key AS holds_first"
    )


@self_cleaning
def _select_required_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(id, signature)`` rows such that any two linked texts share a signature.

    Each text drops signatures, most frequent first, until its ``spare`` difference budget is used
    up. The first and the last signature dropped from a partition each cost one. All texts use the
    same ordering, so both texts of a linked pair keep their rarest shared signature.
    """
    shared = materialize(_find_shared_signatures(texts, similarity))
    frequencies = shared.groupBy("signature").agg(F.count("*").alias("frequency"))
    postings = skew_join(shared, frequencies, "signature").repartition("id")
    frequency_order = [F.desc("frequency"), F.col("signature")]
    partition_index = F.pmod("signature", F.lit(SECTION_PARTITIONS))
    partition_window = Window.partitionBy(
        "id", "band", "section", partition_index
    ).orderBy(*frequency_order)
    band_window = Window.partitionBy("id", "band").orderBy(*frequency_order)
    cumulative_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        postings.withColumn(
            "cost", F.row_number().over(partition_window).isin(1, PARTS).cast("int")
        )
        .withColumn("spent", F.sum("cost").over(cumulative_window))
        .filter(F.col("spent") > F.col("spare"))
        .select("id", "signature")
    )


def _find_shared_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return postings for signatures shared by distinct texts, shuffling the full set only once."""
    postings = map_chunks(
        texts.select(F.col("key.high").alias("id"), "text"),
        partial(_emit_signature_postings, similarity=similarity),
        "signature long, id long, band long, spare long, section long, salt long",
    )
    signature_window = Window.partitionBy("signature", "salt")
    has_multiple_ids = F.min("id").over(signature_window) != F.max("id").over(
        signature_window
    )
    shared = postings.withColumn(
        "shared", has_multiple_ids | (F.col("salt") != 0)
    ).filter("shared")
    return shared.drop("salt", "shared").distinct()


def _emit_signature_postings(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield signature postings once for each distinct text in a task.

    Two postings are enough to show that a signature is shared. Additional postings are salted to
    spread them across partitions, so that a hot signature does not overload a single task.
    """
    seen_ids = set()
    hot_signatures = np.empty(0, np.int64)
    for batch in batches:
        new_rows = {
            key: row
            for row, key in enumerate(batch["id"].to_pylist())
            if key not in seen_ids
        }
        if not new_rows:
            continue
        seen_ids.update(new_rows)
        shingle_sets = similarity.shingle_sets(
            batch["text"].take(list(new_rows.values()))
        )
        columns = similarity.signatures(shingle_sets)
        signatures = columns["signature"]
        ids = np.int64(list(new_rows))[columns["owner"]]
        order = np.argsort(signatures)
        needs_salt = np.isin(signatures, hot_signatures)
        needs_salt[order[2:]] |= signatures[order[2:]] == signatures[order[:-2]]
        hot_signatures = np.unique(signatures[needs_salt])
        metadata = {name: columns[name] for name in ("band", "spare", "section")}
        salts = np.where(needs_salt, ids | 1, 0)
        yield pa.record_batch(
            {"signature": signatures, "id": ids, **metadata, "salt": salts}
        )


@self_cleaning
def _find_candidates(texts: DataFrame, needed: DataFrame) -> DataFrame:
    """Return ``(key, text, signatures, cluster, id)`` for each distinct text that may have a link."""
    buckets = needed.groupBy("signature").agg(
        F.min("id").alias("neighbour"), F.count("*").alias("n")
    )
    shared_postings = materialize(
        skew_join(needed, buckets.filter("n > 1").drop("n"), "signature")
    )
    clusters = linked_groups(shared_postings.select("id", "neighbour")).toDF(
        "id", "cluster"
    )
    candidate_texts = skew_join(
        texts.withColumn("id", F.col("key.high")), clusters, "id"
    )
    distinct_texts = candidate_texts.groupBy("id", "key", "cluster").agg(
        F.first("text").alias("text")
    )
    signature_lists = shared_postings.groupBy("id").agg(
        F.collect_list("signature").alias("signatures")
    )
    return distinct_texts.join(signature_lists, "id").withColumn(
        "id", F.monotonically_increasing_id()
    )
