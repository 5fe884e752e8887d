"""Exact set overlap and similarity joins that avoid pairing all sets with a very common member.

A collection of sets is a table of distinct ``(owner, member)`` rows, where the first column, the
owner, identifies the set. Sets are never collected into arrays, so a set need not fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlattice.operators.joins import fanout_join, skew_join
from medlattice.scratch import materialize

# Tolerance for floating-point bounds, so that rounding never drops a valid pair.
_EPSILON = 1e-6


def set_sizes(sets: DataFrame, alias: str) -> DataFrame:
    """Return the member count for each owner."""
    return sets.groupBy(sets.columns[0]).agg(F.count("*").alias(alias))


def with_sizes(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Add ``left_size`` and ``right_size`` to owner pairs, dropping pairs with an empty set."""
    with_left_size = skew_join(pairs, set_sizes(left, "left_size"), left.columns[0])
    return skew_join(with_left_size, set_sizes(right, "right_size"), right.columns[0])


def shared_members(
    pairs: DataFrame, left: DataFrame, right: DataFrame, member_columns: Sequence[str]
) -> DataFrame:
    """Intersect the given pairs of sets, returning one row per pair and shared member.

    ``member_columns`` identify a member; all other columns are passed through. Each pair expands
    its smaller set and probes the larger, so its cost is bounded by the smaller set, and a very
    common member costs only one probe per pair.
    """
    sized = materialize(with_sizes(pairs, left, right))
    left_is_smaller = F.col("left_size") <= F.col("right_size")

    def probe(condition: Column, smaller: DataFrame, larger: DataFrame) -> DataFrame:
        expanded = skew_join(
            sized.filter(condition).select(*pairs.columns), smaller, smaller.columns[0]
        )
        return skew_join(expanded, larger, [larger.columns[0], *member_columns])

    return probe(left_is_smaller, left, right).unionByName(
        probe(~left_is_smaller, right, left)
    )


def _rank_members_by_frequency(sets: DataFrame, reference_sets: DataFrame) -> DataFrame:
    """Add the set's ``size`` and a ``remaining`` count to each membership row.

    Members are ordered by their frequency in ``reference_sets``, rarest first; ``remaining`` counts
    the members of the set that are at least as frequent as this one. It is computed from a per-set
    frequency histogram, which stays small even for a huge set.
    """
    owner, member = sets.columns
    frequencies = reference_sets.groupBy(member).agg(F.count("*").alias("owners"))
    with_frequency = materialize(
        skew_join(sets, frequencies, member, "left").fillna(0, "owners")
    )
    set_window = Window.partitionBy(owner)
    histogram = (
        with_frequency.groupBy(owner, "owners")
        .count()
        .select(
            owner,
            "owners",
            F.sum("count").over(set_window).alias("size"),
            F.sum("count")
            .over(set_window.orderBy(F.desc("owners")))
            .alias("remaining"),
        )
    )
    return materialize(
        skew_join(with_frequency, histogram, [owner, "owners"]).drop("owners")
    )


def _meets_overlap_thresholds(
    count: Column, min_shared: int, min_for_size: Column
) -> Column:
    return (count >= min_shared) & (count >= min_for_size - _EPSILON)


def find_similar_sets(
    sets: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Return all ``(a, b, shared, similarity)`` with a < b meeting overlap and Jaccard thresholds.

    Uses prefix and positional filtering (Xiao et al., 2008). If two sets share n members, the
    rarest of those has at least n ``remaining`` in both. Only members that could be that rarest one
    generate candidate pairs, which excludes each set's most frequent members. The exact overlap is
    then computed for each candidate.
    """
    memberships = sets.toDF("owner", "member")
    ranked = _rank_members_by_frequency(memberships, memberships)
    overlap_ratio = min_similarity / (1 + min_similarity)

    def get_prefixes(owner: str, size_ratio: float) -> DataFrame:
        in_prefix = _meets_overlap_thresholds(
            F.col("remaining"), min_shared, size_ratio * F.col("size")
        )
        return ranked.filter(in_prefix).toDF(
            owner, "member", f"size_{owner}", f"remaining_{owner}"
        )

    total_size = F.col("size_a") + F.col("size_b")
    remaining = F.least("remaining_a", "remaining_b")
    # The smaller set, a, must share a larger fraction of its members, so its prefix is shorter.
    candidates = (
        fanout_join(
            get_prefixes("a", 2 * overlap_ratio),
            get_prefixes("b", min_similarity),
            "member",
        )
        .filter(F.struct("size_a", "a") < F.struct("size_b", "b"))
        .filter(
            _meets_overlap_thresholds(remaining, min_shared, overlap_ratio * total_size)
        )
        .select(F.least("a", "b"), F.greatest("a", "b"), total_size)
        .toDF("a", "b", "both_sizes")
        .distinct()
    )
    members = ranked.select("owner", "member")
    shared = shared_members(
        candidates, members.toDF("a", "member"), members.toDF("b", "member"), ["member"]
    )
    similarity = F.col("shared") / (F.col("both_sizes") - F.col("shared"))
    return (
        shared.groupBy("a", "b", "both_sizes")
        .agg(F.count("*").alias("shared"))
        .select("a", "b", "shared", similarity.alias("similarity"))
        .filter(
            (F.col("shared") >= min_shared) & (F.col("similarity") >= min_similarity)
        )
    )


def find_overlapping_sets(
    left: DataFrame, right: DataFrame, min_shared: int, min_left_ratio: float = 0.0
) -> DataFrame:
    """Return set pairs sharing at least ``min_shared`` members and ``min_left_ratio`` of the left.

    The result has both owners, ``shared``, ``left_size`` and ``right_size``. Each left set is split
    into a prefix and a suffix, the suffix holding as many of its most frequent members as cannot
    meet the thresholds on their own. Prefix members generate candidate pairs with partial overlap
    counts; suffix members are then looked up only for those candidates.
    """
    (left_owner, member), right_owner = left.columns, right.columns[0]
    owners = [left_owner, right_owner]
    right = materialize(right)
    ranked = _rank_members_by_frequency(left, right)
    in_prefix = _meets_overlap_thresholds(
        F.col("remaining"), min_shared, min_left_ratio * F.col("size")
    )
    candidates = materialize(
        fanout_join(ranked.filter(in_prefix).select(left_owner, member), right, member)
        .groupBy(*owners)
        .agg(F.count("*").alias("shared"))
    )
    suffixes = ranked.filter(~in_prefix).select(left_owner, member)
    suffix_matches = shared_members(
        candidates.select(*owners), suffixes, right, [member]
    )
    totals = (
        candidates.unionByName(suffix_matches.select(*owners, F.lit(1).alias("shared")))
        .groupBy(*owners)
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )
    left_ratio = F.col("shared") / F.col("left_size")
    return with_sizes(totals, ranked, right).filter(left_ratio >= min_left_ratio)
