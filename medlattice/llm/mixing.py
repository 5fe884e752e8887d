"""Mixing sources to target weights with exact token budgets, in built-in expressions only.

Each source is read in a hash-random order, epoch after epoch, until its budget is spent. Whole
epochs take everything, so the plan for a source is just its number of epochs and the point where
the last one is cut. That point is found from keys and sizes alone; texts take no part in the sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlattice.llm.frames import WORD_PATTERN, with_lookup_columns, sanitized_text
from medlattice.operators.joins import skew_join
from medlattice.operators.ranking import number_rows
from medlattice.scratch import Snapshot, materialize, self_cleaning
from medlattice.session import get_shuffle_partitions

Weights = Mapping[str | None, float] | Sequence[float]

# The most documents that one key range is expected to hold; one task sorts a range.
ROWS_PER_RANGE = 100_000


def word_count() -> Column:
    """The number of words between ASCII white space in ``text``; 0 if it is null."""
    return F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` (of the source) and ``taken`` (tokens in the mix).

    The mix holds ``share`` times all tokens, divided among the values of ``source`` by weight.
    No source gives more than ``max_epochs`` times its size; what it lacks is shared out again.
    ``weights`` maps sources to weights (others get none), or is a cycle of weights dealt to the
    sources in code point order. Null is a source like any other, and comes last. ``size`` counts a
    document's tokens and defaults to its words; null or negative sizes count as 0.

    A source gives exactly its target, rounded, because the document at the cut is taken in part.
    Rows with equal source, ``doc_id`` (null too) and size tie: they stand together, and share a cut
    evenly, rounded down. The result depends on the rows and ``seed``, not on their partitioning.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, share, max_epochs) < 0:
        raise ValueError(
            "weights are needed, and no weight, share or epoch limit may be negative"
        )
    size = word_count() if size is None else size
    sized = docs.withColumn("size", F.greatest(size.cast("long"), F.lit(0)))
    source = F.struct(F.col("source").alias("name"))
    draw = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "size")
    items = sized.select(source.alias("key"), draw.alias("draw"), "size")

    def results(plan: Column) -> dict[str, Column]:
        last_epoch = F.when(draw < plan.cut, F.col("size")).when(
            draw == plan.cut, plan.at_cut
        )
        taken = plan.epochs * F.col("size") + last_epoch.otherwise(0)
        return {"source_size": plan.source_size, "target": plan.target, "taken": taken}

    return with_lookup_columns(
        sized, source, _build_source_plans(items, weights, share, max_epochs), results
    )


def apply_mix(mix: DataFrame) -> DataFrame:
    """Carry out a mix by words: one row per use of a document, numbered in ``epoch`` from 0.

    A document that is taken in part is cut after the last word taken. Unused ones are left out.
    """
    taken, size = F.col("taken"), F.col("size")
    epochs = F.sequence(F.lit(0), F.ceil(F.try_divide(taken, size)).cast("int") - 1)
    uses = mix.filter(taken > 0).withColumn("epoch", F.explode(epochs))
    left = taken - F.col("epoch") * size
    spaced_words = F.regexp_extract_all(
        "text", F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    beginning = F.array_join(F.slice(spaced_words, 1, left.cast("int")), "")
    return uses.withColumn(
        "text", F.when(left < size, beginning).otherwise(F.col("text"))
    )


@self_cleaning
def _build_source_plans(
    items: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Per source: its size, target and whole epochs, the draw at the cut, and the tokens there."""
    draws = Snapshot(
        items.groupBy("key", "draw").agg(
            F.sum("size").alias("size"), F.count("*").alias("ties")
        )
    )
    # Several ranges per task, so that a large source spreads over all of them.
    range_rows = min(
        ROWS_PER_RANGE,
        1 + draws.count // (3 * get_shuffle_partitions(items.sparkSession)),
    )
    sources = draws.rows.groupBy("key").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / range_rows).alias("ranges"),
    )
    targets = _with_targets(_with_weights(sources, weights), share, max_epochs)
    budget = F.least(
        F.round("target"), F.floor(max_epochs * F.col("source_size"))
    ).cast("long")
    plans = targets.withColumn("budget", budget).withColumns(
        {
            "epochs": F.expr("budget div greatest(source_size, 1)"),
            "rest": F.expr("budget % greatest(source_size, 1)"),
        }
    )
    summed = _with_prefix_sums(
        skew_join(draws.rows, plans.select("key", "ranges", "rest"), "key")
    )
    left = F.col("rest") - F.col("before")
    cuts = summed.filter((left >= 0) & (left < F.col("size"))).selectExpr(
        "key", "draw AS cut", "(rest - before) div ties AS at_cut"
    )
    return plans.select("key", "source_size", "target", "epochs").join(
        cuts, "key", "left"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        is_named = F.col("key.name").eqNullSafe
        listed = (
            F.when(is_named(name), float(weight)) for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*listed, F.lit(0.0)))
    numbered = number_rows(sources, [], [F.col("key.name").asc_nulls_last()], "number")
    cycle = F.lit([float(weight) for weight in weights])
    return numbered.withColumn("weight", cycle[(F.col("number") - 1) % len(weights)])


def _with_targets(weighted: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Raise the tokens per unit of weight until no further source runs into its limit."""
    sources = materialize(weighted)
    weight = F.col("weight")
    limit = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        full = limit < weight * level
        open_budget = F.sum("source_size") * share - F.sum(
            F.when(full, limit).otherwise(0)
        )
        (raised,) = sources.agg(
            F.try_divide(open_budget, F.sum(F.when(~full, weight)))
        ).first()
        if raised is None or raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, weight * level))
        level = raised


def _with_prefix_sums(draws: DataFrame) -> DataFrame:
    """Add ``before``, the tokens of all smaller draws of the same source.

    Draws are uniform, so ranges of equal width are equally full without sampling. Each range is
    summed by itself; only one total per range meets the others of its source.
    """
    ranged = draws.withColumn(
        "range", F.expr("(shiftright(draw, 32) + 2147483648) * ranges >> 32")
    )

    def total_before(order: str, *group: str) -> Column:
        return F.sum("size").over(Window.partitionBy(*group).orderBy(order)) - F.col(
            "size"
        )

    totals = ranged.groupBy("key", "range").agg(F.sum("size").alias("size"))
    starts = totals.select("key", "range", total_before("range", "key").alias("start"))
    before = F.col("start") + total_before("draw", "key", "range")
    return ranged.join(starts, ["key", "range"]).withColumn("before", before)
