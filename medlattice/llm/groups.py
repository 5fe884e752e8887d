"""Connected components of a sparse graph with 64-bit integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from medlattice.algorithms.components import contract_graph, resolve_merge_labels
from medlattice.llm.workers import prepare_workers
from medlattice.scratch import self_cleaning

# Maximum number of edges resolved in a single task (4 MB).
EDGES_PER_TASK = 250_000


@self_cleaning
def linked_groups(links: DataFrame, task_links: int = EDGES_PER_TASK) -> DataFrame:
    """Find the connected components of ``(id, neighbour)`` edges.

    Returns ``(id, label)`` for every endpoint, where ``label`` is the id of a node in the same
    component. Distributed graph contraction runs until at most ``task_links`` edges remain, and
    a single task then resolves those.
    """
    prepare_workers(links.sparkSession)
    remaining, merges = contract_graph(links, down_to=task_links)
    return resolve_merge_labels(
        [
            *merges,
            remaining.coalesce(1).mapInArrow(
                _resolve_local_components, "id long, leader long"
            ),
        ]
    )


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    links = np.hstack(
        [np.empty((2, 0), np.int64), *(batch.columns for batch in batches)]
    )
    ids, endpoints = np.unique(links, return_inverse=True)
    roots = np.arange(len(ids))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch({"id": ids, "leader": ids[roots]})
