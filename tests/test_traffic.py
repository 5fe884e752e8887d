"""Tests that shuffle and broadcast volumes stay within bounds. All graphs are synthetic."""

import itertools
from collections import Counter
from contextlib import contextmanager

import numpy as np
import pytest

from medlattice import Graph
from medlattice.analysis import repurposing
from medlattice.analysis.profiles import disease_subgraphs
from medlattice.analysis.regulation import Regulation
from medlattice.analysis.repairs import suggest_edge_repairs
from medlattice.learning import outcomes
from medlattice.learning.targets import publish_recommendations
from medlattice.scratch import materialize
from medlattice.sources.tables import EDGE_SCHEMA, NODE_SCHEMA, SCHEMAS
from tests.samples import create_df, collect_sorted_rows, create_updates_df


@contextmanager
def shuffled(spark):
    """Yield shuffle metrics for the jobs run in this context, populated on exit.

    ``bytes`` and ``rows`` are shuffle write totals. ``per_task`` is the highest average number
    of shuffle records read per task in any stage.
    """
    sc, metrics = spark.sparkContext, Counter()
    tracker = sc.statusTracker()
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    yield metrics
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    for stage_id in filter(
        tracker.getStageInfo, {n for job in jobs for n in job.stageIds}
    ):
        stage = scala_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            bytes=stage.shuffleWriteBytes(), rows=stage.shuffleWriteRecords()
        )
        num_tasks = max(stage.numTasks(), 1)
        metrics["per_task"] = max(
            metrics["per_task"], stage.shuffleReadRecords() / num_tasks
        )


def generate_all_edges(sources, metaedge, targets):
    return list(itertools.product(sources, [metaedge], targets))


def named(prefix, count):
    return [f"{prefix}{n}" for n in range(count)]


def get_max_broadcast_rows(df):
    def iter_broadcast_row_counts(plan):
        if plan.nodeName() == "BroadcastExchange":
            yield plan.metrics().apply("numOutputRows").value()
        if "QueryStage" in plan.nodeName():
            yield from iter_broadcast_row_counts(plan.plan())
        for n in range(plan.children().size()):
            yield from iter_broadcast_row_counts(plan.children().apply(n))

    df.collect()
    return max(
        iter_broadcast_row_counts(
            df._jdf.queryExecution().executedPlan().executedPlan()
        ),
        default=0,
    )


def test_recommendations_do_not_broadcast_gene_lists(spark, tmp_path, written):
    edges_df = create_df(
        spark, [(f"C{n}", "CbG", f"G{n}") for n in range(300)], EDGE_SCHEMA
    )
    updates_df = create_updates_df(spark, "edge_updates", "1 1 1 add C1 CbG G0")
    assert publish_recommendations(edges_df, updates_df, str(tmp_path)).count() == 3000
    assert max(get_max_broadcast_rows(df.select("*")) for df in written) <= 300


def create_typed_graph(spark, edge_rows):
    kind_by_prefix = {"A": "Anatomy", "C": "Compound", "D": "Disease", "G": "Gene"}
    node_ids = {
        endpoint for source, _, target in edge_rows for endpoint in (source, target)
    }
    node_rows = [
        (node, node.lower(), kind_by_prefix[node[0]])
        for node in node_ids
        if node[0] in kind_by_prefix
    ]
    return Graph(
        create_df(spark, node_rows, NODE_SCHEMA),
        create_df(spark, edge_rows, EDGE_SCHEMA),
    )


def generate_opposing_edges(num_diseases, num_genes, num_compounds):
    """Generate edges so that every compound opposes every disease through every gene."""
    return [
        *generate_all_edges(named("D", num_diseases), "DlA", ["A"]),
        *generate_all_edges(["A"], "AdG", named("G", num_genes)),
        *generate_all_edges(named("C", num_compounds), "CuG", named("G", num_genes)),
    ]


def test_candidate_features_do_not_fan_out_on_non_hub_genes(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(outcomes, "_LISTED_LOAD", 3)
    edge_rows = generate_opposing_edges(100, 1, 100)
    for n in range(100):
        genes = named(f"G{n}.", 20) + ["Ghub"] * (n < 2)
        edge_rows += generate_all_edges([f"C{n}"], "CbG", genes) + generate_all_edges(
            [f"D{n}"], "DaG", genes
        )
    graph = create_typed_graph(spark, edge_rows)
    gene_paths = outcomes.GenePaths.of(graph.edges)
    regulation = Regulation.of(graph)
    with shuffled(spark) as shuffle_metrics:
        actual = outcomes.candidate_features(gene_paths, regulation).collect()
    path_histogram = Counter(
        (row.gene_paths, row.weighted_gene_paths) for row in actual
    )
    assert path_histogram == {(0, 0): 9898, (1, 0.5): 2, (20, 20): 98, (21, 20.5): 2}
    assert shuffle_metrics["rows"] < 5 * len(actual)


def test_repairs_do_not_shuffle_valid_edges(spark, settings):
    valid_edges = generate_all_edges(named("C", 300), "CbG", named("G", 300))
    graph = create_typed_graph(
        spark, [*valid_edges, *[("G1", "CbG", "C1")] * 2, ("C2", "cbg", "G2")]
    )
    filler_df = spark.range(2000).selectExpr("md5(string(id))", "'other'", "'Gene'")
    graph = Graph(materialize(graph.nodes.union(filler_df)), materialize(graph.edges))
    edge_types_df = create_df(
        spark, [("CbG", "Compound", "binds", "Gene", True)], SCHEMAS["edge_types"]
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "8k"}), shuffled(
        spark
    ) as shuffle_metrics:
        actual = collect_sorted_rows(suggest_edge_repairs(graph, edge_types_df))
    assert actual == [
        ("C2", "cbg", "G2", 1, "C2", "CbG", "G2", False),
        ("G1", "CbG", "C1", 2, "C1", "CbG", "G1", True),
    ]
    assert shuffle_metrics["rows"] < len(valid_edges) / 2


def test_paths_are_shuffled_only_for_diseases_with_many_treatments(spark, no_broadcast):
    treatment_edges = generate_all_edges(
        named("C", 70), "CtD", ["D0"]
    ) + generate_all_edges(named("C", 64), "CtD", ["D1"])
    graph = create_typed_graph(
        spark, generate_opposing_edges(200, 2, 80) + treatment_edges
    )
    with shuffled(spark) as shuffle_metrics:
        paths = collect_sorted_rows(repurposing.opposing_paths(graph))
    assert len(set(paths)) == len(paths) == 200 * 2 * 80
    assert all(
        path[5] == ((path[3], "CtD", path[0]) in treatment_edges) for path in paths
    )
    assert shuffle_metrics["rows"] < len(paths) / 2


def test_drug_combinations_shuffle_candidate_genes_once(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(repurposing, "_PATHS_PER_PIECE", 700, raising=False)
    edge_rows = generate_opposing_edges(40, 10, 100) + generate_all_edges(
        ["A"], "AdG", ["Gx", "Gy", "Gz"]
    )
    edge_rows += generate_all_edges(
        ["Cx"], "CuG", ["G0", "Gx", "Gy"]
    ) + generate_all_edges(["Cz"], "CuG", ["Gy", "Gz"])
    graph = create_typed_graph(
        spark, edge_rows + generate_all_edges(["C0"], "CtD", named("D", 40))
    )
    with shuffled(spark) as shuffle_metrics:
        selection_counts = Counter(
            row[1:] for row in collect_sorted_rows(repurposing.drug_combinations(graph))
        )
    assert selection_counts == {
        (1, "C1", 10, 10): 40,
        (2, "Cx", 2, 12): 40,
        (3, "Cz", 1, 13): 40,
    }
    assert shuffle_metrics["rows"] < 2 * 40 * 10 * 100


def test_subgraphs_join_node_names_before_fanout(spark, no_broadcast):
    graph = create_typed_graph(spark, generate_opposing_edges(150, 150, 0))
    with shuffled(spark) as shuffle_metrics:
        actual = disease_subgraphs(graph).collect()
    assert Counter(row.hop for row in actual) == {1: 150, 2: 150 * 150}
    assert all(row[5:] == (row.source.lower(), row.target.lower()) for row in actual)
    assert shuffle_metrics["rows"] < len(actual) / 2


def test_new_indications_shuffle_pairs_once(spark, no_broadcast):
    graph = create_typed_graph(spark, generate_opposing_edges(300, 1, 100))
    with shuffled(spark) as shuffle_metrics:
        actual = repurposing.new_indications(graph).collect()
    assert [row[1:] for row in actual] == [(300, sorted(named("D", 300))[:5])] * 100
    assert shuffle_metrics["rows"] < 1.5 * 300 * 100
