"""SimHash fingerprints (Charikar, 2002) and their search by permuted block tables (Manku, Jain and
Das Sarma, 2007), in built-in expressions only."""

import operator
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.llm.frames import (
    let,
    with_lookup_columns,
    text_hash_key,
    sanitized_text,
)
from medlattice.operators.joins import skew_join
from medlattice.scratch import materialize, self_cleaning
from medlattice.session import get_shuffle_partitions

FINGERPRINT_BITS = 64
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Longer words are rarer and say more about a text, up to about this many characters.
INFORMATIVE_TERM_LENGTH = 12
# Fingerprints per side of one tile of comparisons.
TILE_ROWS = 512


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint``, a long. Equal texts get equal ones, and a text without terms gets 0.

    Null texts are empty; every row is kept, repeated or not, with its other columns.
    """
    table = text_fingerprints(docs)
    return with_lookup_columns(
        docs, text_hash_key(), table, lambda entry: {"fingerprint": entry.fingerprint}
    )


def text_fingerprints(docs: DataFrame) -> DataFrame:
    """``(key, fingerprint)`` for every distinct text, under its ``text_key``.

    Terms are the lower-cased runs of letters and digits. Each votes for the bits that are set in
    its hash and against the others, with the weight length * (1 + floor(log2(occurrences))). A bit
    is set if it wins its vote; a tie leaves it clear. Votes are summed before the shuffle, and
    copies of a text only scale them, so the shuffle carries one row per text and task.
    """
    terms = F.sort_array(
        F.regexp_extract_all(F.lower(sanitized_text()), F.lit(TERM_PATTERN), 0)
    )
    weighted = docs.select(
        text_hash_key().alias("key"), let(terms, _weighted_hashes).alias("terms")
    )
    votes = weighted.select("key", F.inline_outer("terms"))
    winners = [
        F.expr(
            f"shiftleft(if(2 * sum((hash >> {bit} & 1) * weight) > sum(weight), 1L, 0L), {bit})"
        )
        for bit in range(FINGERPRINT_BITS)
    ]
    fingerprint = F.aggregate(
        F.array(*winners), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)
    )
    return votes.groupBy("key").agg(fingerprint.alias("fingerprint"))


def _weighted_hashes(terms: Column) -> Column:
    """``(hash, weight)`` for each run of equal terms in a sorted array."""

    def weigh(last: Column, previous_last: Column) -> Column:
        occurrences = last - F.coalesce(previous_last, F.lit(-1))
        length = F.least(F.length(terms[last]), F.lit(INFORMATIVE_TERM_LENGTH))
        weight = length * (1 + F.floor(F.log2(occurrences + 0.5)))
        return F.struct(F.xxhash64(terms[last]).alias("hash"), weight.alias("weight"))

    marks = F.transform(
        terms, lambda term, at: F.when(~term.eqNullSafe(F.get(terms, at + 1)), at)
    )
    return let(
        F.array_compact(marks),
        lambda lasts: F.transform(
            lasts, lambda last, run: weigh(last, F.get(lasts, run - 1))
        ),
    )


def distance(one: Column, other: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(one.bitwiseXOR(other))


def hamming_similarity(one: Column, other: Column) -> Column:
    """The share of bits in which two fingerprints agree; about a half for unrelated texts."""
    return 1 - distance(one, other) / FINGERPRINT_BITS


@self_cleaning
def near_fingerprints(
    rows: DataFrame, radius: int = 3, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """``(fingerprint, neighbour, distance)`` for all different fingerprints within ``radius`` bits.

    Each pair comes once, the smaller value first. Rows that share a fingerprint are one class and
    are not paired with each other. Null fingerprints are ignored.
    """
    found = _neighbour_lists(_classes(rows), radius, tile_rows)
    pairs = found.select(
        "fingerprint", F.explode("neighbours.fingerprint").alias("neighbour")
    )
    apart = distance(pairs.fingerprint, pairs.neighbour)
    return pairs.filter(pairs.fingerprint < pairs.neighbour).withColumn(
        "distance", apart
    )


def with_neighbour_counts(
    rows: DataFrame, radius: int = 3, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add ``n_near``: how many other rows have a ``fingerprint`` within ``radius`` bits.

    Repeated rows count each other. A null fingerprint is near to nothing. No pair is listed.
    """
    return with_lookup_columns(
        rows,
        F.col("fingerprint"),
        _count_neighbours(rows, radius, tile_rows),
        lambda entry: {"n_near": F.coalesce(entry.n_near, F.lit(0))},
    )


@self_cleaning
def _count_neighbours(rows: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    classes = _classes(rows)
    in_reach = F.aggregate(
        "neighbours.copies", F.lit(0).cast("long"), lambda a, b: a + b
    )
    others = _neighbour_lists(classes, radius, tile_rows).select(
        "fingerprint", in_reach
    )
    equals = classes.filter(classes.copies > 1).select(
        "fingerprint", classes.copies - 1
    )
    both = others.union(equals).toDF("key", "rows")
    return both.groupBy("key").agg(F.sum("rows").alias("n_near"))


def _classes(rows: DataFrame) -> DataFrame:
    known = rows.select("fingerprint").dropna()
    return materialize(known.groupBy("fingerprint").agg(F.count("*").alias("copies")))


def table_masks(radius: int, key_blocks: int = 3) -> list[int]:
    """The key bits of each table, as signed longs.

    Of ``radius + key_blocks`` blocks, fingerprints within the radius agree in ``key_blocks`` at
    least, and there is a table for every choice of that many. Masking the other blocks out groups
    the same fingerprints as permuting the chosen ones to the front and sorting would.
    """
    blocks = radius + key_blocks
    if radius < 0 or blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"the radius must lie between 0 and {FINGERPRINT_BITS - key_blocks}"
        )
    edges = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [(1 << stop) - (1 << start) for start, stop in pairwise(edges)]
    masks = (
        reduce(operator.or_, chosen) for chosen in combinations(block_masks, key_blocks)
    )
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks
    ]


def _neighbour_lists(classes: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """``(fingerprint, neighbours)``; the lists of one fingerprint hold each neighbour once."""
    masks = F.lit(table_masks(radius)).cast("array<long>")
    strips = _split_buckets(classes, masks, tile_rows)
    tile = ["mask", "prefix", "row", "column"]

    def side(own: str, other: str, members: str) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0), F.col("strips") - 1)).alias(other)
        placed = strips.select(
            "mask", "prefix", strips.strip.alias(own), everywhere, "members"
        )
        dealt = placed.repartition(get_shuffle_partitions(classes.sparkSession), *tile)
        return dealt.withColumnRenamed("members", members)

    def found_here(other: Column) -> Column:
        differing = F.col("fingerprint").bitwiseXOR(other.fingerprint)
        first_table = F.get(
            F.filter(masks, lambda mask: mask.bitwiseAND(differing) == 0), 0
        )
        near = F.bit_count(differing).between(1, radius)
        return near & (first_table == F.col("mask"))

    tiles = side("row", "column", "ours").join(side("column", "row", "theirs"), tile)
    ours = tiles.select(
        "mask", "theirs", F.explode("ours.fingerprint").alias("fingerprint")
    )
    return ours.select(
        "fingerprint", F.filter("theirs", found_here).alias("neighbours")
    )


def _split_buckets(classes: DataFrame, masks: Column, tile_rows: int) -> DataFrame:
    """The buckets that hold several fingerprints, cut into strips of about ``tile_rows``."""
    bucket = ["mask", "prefix"]
    entries = classes.withColumn("mask", F.explode(masks))
    entries = entries.withColumn(
        "prefix", entries.fingerprint.bitwiseAND(F.col("mask"))
    )
    sizes = entries.groupBy(*bucket).count().filter(F.col("count") > 1)
    shared = sizes.select(*bucket, F.ceil(F.col("count") / tile_rows).alias("strips"))
    return materialize(
        skew_join(entries, shared, bucket)
        .groupBy(
            *bucket,
            "strips",
            F.pmod(F.xxhash64("fingerprint"), "strips").alias("strip"),
        )
        .agg(F.collect_list(F.struct("fingerprint", "copies")).alias("members"))
    )
