"""Tests for loads and merges on the sample graph."""

import pytest

from medlattice import GraphStore
from medlattice.ingest.loads import LoadReport, load_checked, load_unchecked
from medlattice.ingest.merges import (
    MergeReport,
    apply_feed,
    compact_store,
    merge_edge_files,
    merge_feed,
)
from tests.samples import (
    NODES,
    edges,
    nodes,
    parse_rows,
    collect_sorted_rows,
    create_updates_df,
    write_graph_files,
)


@pytest.fixture
def store(spark, tmp_path):
    return GraphStore(spark, str(tmp_path / "store"))


def test_unchecked_load_appends_unless_overwrite_is_set(store, graph, tmp_path):
    files = write_graph_files(tmp_path)
    assert load_unchecked(store, *files) == LoadReport(
        nodes=17, edges=31, refused_files=0
    )
    load_unchecked(store, *files)
    assert store.graph().edges.count() == 62
    load_unchecked(store, *files, overwrite=True)
    assert collect_sorted_rows(store.graph().nodes) == collect_sorted_rows(graph.nodes)
    assert collect_sorted_rows(store.graph().edges) == collect_sorted_rows(graph.edges)


@pytest.mark.parametrize(
    ("more_nodes", "created"), [("", 26), ("C1 alpha Compound", 33)]
)
def test_checked_load_creates_relationship_per_matching_endpoint_pair(
    store, tmp_path, more_nodes, created
):
    assert (
        load_checked(store, *write_graph_files(tmp_path, NODES + more_nodes)).edges
        == created
    )
    assert store.checked_graph().edges.count() == created


def test_swapped_files_are_rejected_without_writing(store, tmp_path):
    node_file, edge_file = write_graph_files(tmp_path)
    assert load_checked(store, edge_file, node_file) == LoadReport(
        0, 0, refused_files=2
    )
    assert not store.nodes.exists()


def test_apply_feed_is_idempotent_and_rejects_null_keys(spark, store, tmp_path):
    store.nodes.append(
        nodes(spark, "A a Gene; A z Gene; B b Gene; C c Gene; C c Gene; - x Gene")
    )
    updates_df = create_updates_df(
        spark,
        "node_updates",
        """1 5 9 add A first Gene; 2 5 6 add A - Compound; 3 1 20 remove A - -
           4 5 5 remove B - -; 5 5 5 remove Z - -; 6 5 5 add N n Gene; 6 5 5 add N n Gene
           7 5 5 remove - - -""",
    )
    rejects_path = str(tmp_path / "rejects")
    assert apply_feed(store.nodes, updates_df, rejects_path) == MergeReport(
        inserted=1, replaced=1, removed=1
    )
    assert apply_feed(store.nodes, updates_df, rejects_path) == MergeReport(0, 0, 0)
    expected = parse_rows("- x Gene; A - Compound; C c Gene; C c Gene; N n Gene")
    assert collect_sorted_rows(store.graph().nodes) == expected
    assert collect_sorted_rows(
        spark.read.parquet(rejects_path).select("update_id")
    ) == [(7,)]


def test_late_update_does_not_overwrite_newer_update_after_compaction(spark, store):
    store.edges.append(edges(spark, "A T B; A T B; C T D; C T D"))
    merge_feed(
        store.edges,
        create_updates_df(spark, "edge_updates", "1 9 9 remove A T B; 2 9 9 add E T F"),
    )
    assert collect_sorted_rows(compact_store(store).select("source", "copies")) == [
        ("C", 2),
        ("E", 1),
    ]
    merge_feed(
        store.edges,
        create_updates_df(
            spark, "edge_updates", "3 1 99 add A T B; 4 1 99 remove E T F"
        ),
    )
    assert collect_sorted_rows(store.graph().edges) == parse_rows("C T D; E T F")


def test_merge_edge_files_inserts_new_edges_once(spark, store, tmp_path):
    store.edges.append(edges(spark, "A T B; A T B; C T D; - T D"))
    _, edge_file = write_graph_files(tmp_path, edge_text="A T B; E T F; E T F; G - H")
    assert collect_sorted_rows(
        merge_edge_files(store, edge_file, str(tmp_path / "rejects"))
    ) == [
        ("A", "T", "B", "confirmed", 2),
        ("C", "T", "D", "stored_only", 1),
        ("E", "T", "F", "inserted", 1),
    ]
    merge_edge_files(store, edge_file, str(tmp_path / "rejects"))
    assert collect_sorted_rows(store.graph().edges) == parse_rows(
        "- T D; A T B; A T B; C T D; E T F"
    )
