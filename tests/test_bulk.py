"""Tests that bulk operations on synthetic graphs are exact without shuffling one row per edge."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from medlattice import Graph, GraphStore
from medlattice.algorithms import blocks, cohesion
from medlattice.algorithms.components import connected_components
from medlattice.algorithms.network import Network
from medlattice.algorithms.proximity import set_distances
from medlattice.algorithms.walks import pagerank
from medlattice.ingest.candidates import candidate_table, refresh_candidates
from medlattice.ingest.journal import load_resumably, read_journal
from medlattice.ingest.receipts import load_with_audit
from medlattice.operators import parcels
from medlattice.operators.nodes import create_id_df, resolve_endpoints
from medlattice.operators.sketches import two_hop_reach
from medlattice.sources.lookup import IndexedLookup, index_store
from medlattice.sources.tables import EDGE_SCHEMA, NODE_SCHEMA
from medlattice.streaming.loads import BatchedEdgeLoad
from tests import brute_force
from tests.samples import (
    edges,
    create_df,
    sort_rows,
    collect_sorted_rows,
    create_updates_df,
    write_graph_files,
)
from tests.test_traffic import generate_all_edges, named, shuffled, create_typed_graph

LINK_SCHEMA = "id string, neighbour string"
IDS = named("n", 300)
PAIRS = [
    (a, b) for n, a in enumerate(IDS) for b in random.Random(n).sample(IDS, 1 + n // 2)
]


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(parcels, "ROWS_PER_RANGE", 6000)
    monkeypatch.setattr(parcels, "_BATCH_ROWS", 1000)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "_IDS_PER_BLOCK", 120)


def test_pagerank_avoids_per_link_shuffle(spark, small_blocks):
    with shuffled(spark) as shuffle_metrics:
        actual = collect_sorted_rows(
            pagerank(create_id_df(spark, IDS), create_df(spark, PAIRS, LINK_SCHEMA))
        )
    assert dict(actual) == pytest.approx(brute_force.pagerank(IDS, PAIRS), rel=0.01)
    assert shuffle_metrics["rows"] < len(PAIRS) / 4


def test_pagerank_is_unchanged_when_blocks_exceed_task_limit(
    spark, small_blocks, monkeypatch
):
    ids_df = create_id_df(spark, IDS)
    links_df = create_df(spark, PAIRS[:150], LINK_SCHEMA)
    block_based_ranks = dict(collect_sorted_rows(pagerank(ids_df, links_df)))
    monkeypatch.setattr(blocks, "_OVERLOAD", 0)
    assert dict(collect_sorted_rows(pagerank(ids_df, links_df))) == pytest.approx(
        block_based_ranks, rel=1e-9
    )


def test_lookup_join_distributes_hot_key_and_preserves_nulls_and_duplicates(
    spark, small_ranges
):
    keys = ["hot"] * 6 + [None, "", "absent", "é", "\U0001f9ec", "\uffff"]
    skewed_df = create_df(
        spark, [(n, keys[n % 12]) for n in range(12_000)], "n int, key string"
    )
    lookup_rows = [
        ("hot", 1),
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("", None),
        ("\uffff", 4),
        ("é", 5),
    ]
    lookup_df = create_df(spark, lookup_rows, "key string, value int")
    result_df = parcels.lookup_join(skewed_df, lookup_df, ["key"], keep_unmatched=True)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left").select("n", "key", "value")
    )
    assert (
        result_df.filter("key = 'hot'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 2
    )


def create_adjacency_df(spark, adjacency):
    return create_df(
        spark,
        [(a, b) for a, neighbours in adjacency.items() for b in neighbours],
        LINK_SCHEMA,
    )


def test_two_hop_reach_shuffles_each_sketch_once_per_block(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(blocks, "_IDS_PER_BLOCK", 1000)
    star_pairs = [(f"hub{n % 7 == 0}", f"leaf{n}") for n in range(5000)]
    adjacency = brute_force.build_adjacency(
        [*PAIRS, *star_pairs, ("n0", "leaf0"), ("n1", "leaf1")]
    )
    with shuffled(spark) as shuffle_metrics:
        actual = collect_sorted_rows(
            two_hop_reach(create_adjacency_df(spark, adjacency))
        )
    assert [row[:2] for row in actual] == sort_rows(
        (a, len(neighbours)) for a, neighbours in adjacency.items()
    )
    for node, _, reach in actual:
        exact_reach = len(
            adjacency[node].union(
                *(adjacency[neighbour] for neighbour in adjacency[node])
            )
        )
        is_sampled = "hubFalse" in {node, *adjacency[node]}
        assert reach == pytest.approx(exact_reach, rel=0.05 if is_sampled else 0)
    assert shuffle_metrics["rows"] < len(PAIRS)


def create_graph_with_duplicates(spark):
    """Create a graph where two IDs have no node row and one ID has two.

    One of the two edge types (CtD) is traversed in reverse, from target to source.
    """
    node_rows = [(node, node.upper(), "Gene") for node in IDS[2:]] + [
        ("n7", None, "Disease")
    ]
    edge_rows = [(a, ("CtD", "DaG")[n % 2], b) for n, (a, b) in enumerate(PAIRS)]
    edge_rows += [
        edge_rows[-1],
        (None, "DaG", "n7"),
        ("n7", None, "n8"),
        ("n7", "CtD", None),
    ]
    return Graph(
        create_df(spark, node_rows, NODE_SCHEMA),
        create_df(spark, edge_rows, EDGE_SCHEMA),
    )


def test_audited_load_avoids_per_edge_shuffle(
    spark, tmp_path, no_broadcast, small_ranges
):
    graph = create_graph_with_duplicates(spark)
    store = GraphStore(spark, str(tmp_path))
    with shuffled(spark) as shuffle_metrics:
        *_, audit_record = load_with_audit(store, graph)
    assert shuffle_metrics["rows"] < len(PAIRS) / 4
    assert audit_record.rows_dropped == 3 + sum(
        bool({"n0", "n1"} & {a, b}) for a, b in PAIRS
    )
    expected_df = resolve_endpoints(graph.edges, graph.nodes)
    assert collect_sorted_rows(store.relationships.read()) == collect_sorted_rows(
        expected_df
    )
    for metaedge, sort_column in (("DaG", "source"), ("CtD", "target")):
        files = tmp_path.glob(f"relationships/*/metaedge={metaedge}/*.parquet")
        keys_per_file = sorted(
            pq.ParquetFile(file).read()[sort_column].to_pylist() for file in files
        )
        keys = [key for file_keys in keys_per_file for key in file_keys]
        assert len(keys_per_file) > 2 and keys == sorted(keys)


def test_loads_without_edges_or_nodes_return_audit_records(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path))
    empty_nodes_df = create_df(spark, [], NODE_SCHEMA)
    for load_no, edge_text, rows_read in ((1, "", 0), (2, "A T B", 1)):
        *_, audit_record = load_with_audit(
            store, Graph(empty_nodes_df, edges(spark, edge_text))
        )
        assert audit_record == (load_no, "relationships", rows_read, 0, rows_read, 0)


def test_refresh_candidates_avoids_per_pair_shuffle(spark, tmp_path):
    diseases = named("D", 200)
    compounds = named("C", 200)
    edge_rows = (
        generate_all_edges(diseases, "DlA", ["A"])
        + [("A", "AdG", "G")]
        + generate_all_edges(compounds, "CuG", ["G"])
    )
    graph = create_typed_graph(spark, edge_rows)
    table = candidate_table(spark, str(tmp_path))
    updates_df = create_updates_df(
        spark, "edge_updates", "1 1 1 remove C1 CuG G; 2 1 1 add C2 CtD D3"
    )
    with shuffled(spark) as shuffle_metrics:
        changes = collect_sorted_rows(refresh_candidates(table, graph, updates_df))
    assert changes == sort_rows(
        [("D3", "C2", "lost"), *((d, "C1", "lost") for d in diseases)]
    )
    assert shuffle_metrics["rows"] < len(diseases) * len(compounds) / 2


def test_set_distances_skips_neighbourhood_expansion_for_direct_hub_links(
    spark, written
):
    ring_pairs = [
        (f"n{n}", f"n{(n + step) % 300}") for n in range(300) for step in range(1, 11)
    ]
    adjacency = brute_force.build_adjacency(
        [*ring_pairs, *(("hub", node) for node in IDS)]
    )
    members = [(set_id, node) for set_id in range(100) for node in ("hub", *IDS[::20])]
    result_df = set_distances(
        create_df(spark, [(set_id, 0) for set_id in range(100)], "a int, b int"),
        create_df(spark, members, "a int, id string"),
        create_df(spark, [(0, "n1")], "b int, id string"),
        create_adjacency_df(spark, adjacency),
        radius=1,
    )
    assert collect_sorted_rows(result_df) == [(set_id, 0, 1) for set_id in range(100)]
    assert max(df.count() for df in written) <= sum(map(len, adjacency.values()))


def test_core_numbers_avoids_per_message_shuffle(spark, small_blocks):
    adjacency = brute_force.build_adjacency(PAIRS)
    with Network(create_adjacency_df(spark, adjacency)) as network, shuffled(
        spark
    ) as shuffle_metrics:
        actual = dict(
            collect_sorted_rows(cohesion.core_numbers(network).drop("degree"))
        )
    assert actual == brute_force.core_numbers(adjacency)
    assert shuffle_metrics["rows"] < len(PAIRS) / 4


def test_core_numbers_when_blocks_exceed_task_limit(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_OVERLOAD", 0)
    adjacency = brute_force.build_adjacency(PAIRS[:400])
    with Network(
        create_adjacency_df(spark, adjacency), neighbours_per_piece=10
    ) as network:
        actual = dict(
            collect_sorted_rows(cohesion.core_numbers(network).drop("degree"))
        )
    assert actual == brute_force.core_numbers(adjacency)


def test_connected_components_avoids_per_link_shuffle_above_threshold(
    spark, small_ranges, monkeypatch
):
    monkeypatch.setattr(
        "medlattice.algorithms.components._MANY_LINKS", 1000, raising=False
    )
    links_df = create_df(spark, [*PAIRS, ("y", "x"), ("x", "y")], LINK_SCHEMA)
    with shuffled(spark) as shuffle_metrics:
        actual = collect_sorted_rows(
            connected_components(create_id_df(spark, [*IDS, "x", "y"]), links_df)
        )
    assert actual == sort_rows((node, "n0", 300) for node in IDS) + [
        ("x", "x", 2),
        ("y", "x", 2),
    ]
    assert shuffle_metrics["rows"] < len(PAIRS) / 2


def test_streaming_batch_avoids_per_edge_shuffle(spark, tmp_path, small_ranges):
    graph = create_graph_with_duplicates(spark)
    store = GraphStore(spark, str(tmp_path / "store"))
    store.nodes.append(graph.nodes)
    job = BatchedEdgeLoad(store, str(tmp_path / "job"))
    with shuffled(spark) as shuffle_metrics:
        for _ in range(2):
            job.process(graph.edges, "first")
    assert job.created == resolve_endpoints(graph.edges, graph.nodes).count()
    assert shuffle_metrics["rows"] < len(PAIRS) / 4


def test_loading_and_indexing_avoid_expensive_sorts(
    spark, tmp_path, no_broadcast, written
):
    graph = create_graph_with_duplicates(spark)
    store = GraphStore(spark, str(tmp_path))
    store.edges.append(graph.edges)
    index_store(store)
    load_plan, index_plan = (
        df._jdf.queryExecution().sparkPlan().toString() for df in written
    )
    sorts = [line for line in load_plan.splitlines() if " Sort " in line]
    assert sorts and not any(" IN " in line for line in sorts)
    assert "partial_min(low" in index_plan
    result_df = (
        IndexedLookup(store.edges)
        .find(create_id_df(spark, "n7"))
        .select(*graph.edges.columns)
    )
    expected_df = graph.edges.filter("if(metaedge = 'CtD', target, source) = 'n7'")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("own_vote", [True, False])
def test_block_based_label_propagation_matches_row_based(
    spark, small_blocks, monkeypatch, own_vote
):
    community_pairs = [
        (a, b) for a, b in PAIRS if a[-1] == b[-1] or "n299" in (a, b)
    ] + PAIRS[:200]
    with Network(
        create_adjacency_df(spark, brute_force.build_adjacency(community_pairs))
    ) as network:
        with shuffled(spark) as shuffle_metrics:
            labels = collect_sorted_rows(
                cohesion.propagate_labels(network, own_vote=own_vote)
            )
        monkeypatch.setattr(blocks, "_OVERLOAD", 0)
        assert labels == collect_sorted_rows(
            cohesion.propagate_labels(network, own_vote=own_vote)
        )
    assert shuffle_metrics["rows"] < network.link_count


def test_resumable_load_shuffles_individual_records_only_once(
    spark, tmp_path, settings
):
    node_text = "; ".join(f"{node} name K" for node in [*IDS[1:], "n7"])
    files = write_graph_files(
        tmp_path, node_text, "; ".join(f"{a} T {b}" for a, b in PAIRS)
    )
    store = GraphStore(spark, str(tmp_path / "store"))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "12k"}), shuffled(
        spark
    ) as shuffle_metrics:
        created_count = load_resumably(store, *files)
    assert created_count == sum(
        2 ** pair.count("n7") for pair in PAIRS if "n0" not in pair
    )
    assert read_journal(store).agg(F.sum("dropped")).first()[0] == sum(
        "n0" in p for p in PAIRS
    )
    assert shuffle_metrics["rows"] < 1.5 * len(PAIRS)
