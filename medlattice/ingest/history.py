"""Edge validity history (SCD Type 2) for point-in-time graph queries."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.graph import EDGE_COLUMNS
from medlattice.operators.edges import filter_complete_edges
from medlattice.operators.ranking import number_rows
from medlattice.scratch import materialize

_EDGE_KEY = list(EDGE_COLUMNS)


def build_edge_history(edges: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each edge's contiguous validity periods: ``period_no``, ``valid_from``, ``valid_to``.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means unbounded. Among updates
    to an edge with the same timestamp, only the one with the highest id applies. Only updated edges
    are sorted, and the updates of a frequently changed edge are spread across tasks to avoid skew.
    """
    deduped_updates = materialize(
        filter_complete_edges(updates)
        .groupBy(*_EDGE_KEY, "changed_at")
        .agg((~F.max_by("is_removal", "update_id")).alias("present"))
    )
    updated_keys = deduped_updates.select(
        *_EDGE_KEY, F.lit(True).alias("present")
    ).distinct()
    base_edges = (
        filter_complete_edges(edges)
        .select(*_EDGE_KEY)
        .distinct()
        .join(updated_keys, _EDGE_KEY, "left")
    )
    base_edges = materialize(base_edges)
    events = deduped_updates.unionByName(
        base_edges.filter("present"), allowMissingColumns=True
    )

    numbered_events = materialize(
        number_rows(events, _EDGE_KEY, ["changed_at"], "step")
    )
    previous_states = numbered_events.selectExpr(
        *_EDGE_KEY, "step + 1 AS step", "present AS was_present"
    )
    with_previous = numbered_events.join(
        previous_states, [*_EDGE_KEY, "step"], "left"
    ).fillna({"was_present": False})
    transitions = materialize(with_previous.filter("present != was_present"))
    # Transitions alternate between insert and delete, so each pair defines one period.
    periods = (
        number_rows(transitions, _EDGE_KEY, ["changed_at"], "turn")
        .groupBy(*_EDGE_KEY, F.ceil(F.col("turn") / 2).cast("int").alias("period_no"))
        .agg(
            F.max(F.when(F.col("present"), F.col("changed_at"))).alias("valid_from"),
            F.max(F.when(~F.col("present"), F.col("changed_at"))).alias("valid_to"),
        )
    )
    unchanged_edges = base_edges.filter("present IS NULL").select(
        *_EDGE_KEY, F.lit(1).alias("period_no")
    )
    return periods.unionByName(unchanged_edges, allowMissingColumns=True)


def edges_as_of(history: DataFrame, timestamp: datetime.datetime) -> DataFrame:
    """Return the edges valid at ``timestamp``, using the standard edge schema."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= timestamp)
    has_not_ended = F.isnull("valid_to") | (F.col("valid_to") > timestamp)
    return history.filter(has_started & has_not_ended).select(*EDGE_COLUMNS)
