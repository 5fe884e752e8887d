"""Tests for stored tables, bucketed tables, output directories and scratch space."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from medlattice import GraphStore
from medlattice.analysis.profiles import look_up_pairs
from medlattice.graph import NODE_COLUMNS
from medlattice.scratch import materialize, scratch_path, scratch_scope, self_cleaning
from medlattice.sources import store
from medlattice.sources.buckets import write_bucketed
from medlattice.sources.lookup import IndexedLookup, index_store
from medlattice.sources.results import publish
from medlattice.sources.store import Table
from medlattice.sources.tables import NODE_SCHEMA
from tests.samples import (
    get_executed_plan,
    create_df,
    nodes,
    sort_rows,
    parse_rows,
    collect_sorted_rows,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "nodes"), NODE_SCHEMA, ["id"], "kind")


def test_append_adds_rows_and_upsert_replaces_only_earlier_rows(spark, table):
    assert table.append(nodes(spark, "A a Gene; A a Gene; B b Gene; - x Gene")) == 4
    snapshot_df = table.read()
    table.upsert(nodes(spark, "A new Compound"))
    table.append(nodes(spark, "A later Gene"))
    assert collect_sorted_rows(table.read()) == parse_rows(
        "- x Gene; A later Gene; A new Compound; B b Gene"
    )
    assert snapshot_df.count() == 4


def test_replace_retains_and_reports_unused_folders(spark, table):
    table.append(nodes(spark, "A a Gene; B b Gene"))
    table.replace(table.read().filter("id = 'B'"))
    assert collect_sorted_rows(table.read()) == parse_rows("B b Gene")
    (unused_folder,) = table.unused_folders()
    assert Path(unused_folder).exists()
    table.replace(table.read().limit(0))
    assert collect_sorted_rows(table.read()) == []
    table.upsert(nodes(spark, "C c Gene"))
    assert collect_sorted_rows(table.read()) == parse_rows("C c Gene")


def test_every_file_is_sorted_by_key(spark, table):
    unsorted_df = spark.range(500).selectExpr(
        "md5(string(id)) AS id", "string(id % 2) AS kind"
    )
    table.append(unsorted_df)
    file_contents = [
        pq.ParquetFile(file).read() for file in Path(table.path).rglob("*.parquet")
    ]
    assert sum(map(len, file_contents)) == 500
    assert all(
        rows["id"].to_pylist() == sorted(rows["id"].to_pylist())
        for rows in file_contents
    )


def test_append_range_partitions_files_within_each_edge_type(spark, tmp_path, settings):
    edges_df = spark.range(3000).selectExpr(
        "md5(string(id)) source",
        "if(id % 2 = 0, 'DaG', 'CtD') metaedge",
        "sha(string(id)) target",
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        GraphStore(spark, str(tmp_path)).edges.append(edges_df)
    for metaedge, sort_column in (("DaG", "source"), ("CtD", "target")):
        files = tmp_path.glob(f"edges/*/metaedge={metaedge}/*.parquet")
        keys_per_file = sorted(
            pq.ParquetFile(file).read()[sort_column].to_pylist() for file in files
        )
        keys = [key for file_keys in keys_per_file for key in file_keys]
        assert len(keys_per_file) > 2 and keys == sorted(keys)


def test_indexed_lookup_skips_files_for_large_id_sets(spark, tmp_path, settings):
    graph_store = GraphStore(spark, str(tmp_path))
    nodes_df = spark.range(200_000).selectExpr(
        "format_string('%06d', id) AS id", "'Gene' AS kind"
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        graph_store.nodes.append(nodes_df)
    index_store(graph_store)
    lookup = IndexedLookup(graph_store.nodes)
    assert lookup.find(nodes_df.filter("id < '060000'").select("id")).count() == 60_000
    assert 0 < lookup.bytes_opened() < 0.6 * lookup.bytes_stored()


def test_consecutive_appends_are_compacted_by_level(spark, table, monkeypatch):
    monkeypatch.setattr(store, "MERGED_APPENDS", 2)
    folder_counts = []
    for name in "abcde":
        table.append(nodes(spark, f"A {name} Gene; B {name} -"), tag=name)
        folder_counts.append(len(table.folders()))
    assert folder_counts == [1, 1, 2, 1, 2]
    assert table.append(nodes(spark, "A again Gene"), tag="a") == 0
    assert collect_sorted_rows(table.read().select("id", "name")) == [
        (a, b) for a in "AB" for b in "abcde"
    ]


def test_empty_append_writes_nothing(spark, table):
    assert table.append(nodes(spark, "")) == 0
    assert not table.exists()
    assert not list(Path(table.path).rglob("*"))
    assert table.read().columns == list(NODE_COLUMNS)


def test_tagged_write_is_idempotent(spark, table):
    assert [table.append(nodes(spark, "A a Gene"), tag) for tag in "xyx"] == [1, 1, 0]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(nodes(spark, "A a Gene"))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(table.read().withColumn("name", F.raise_error("stopped midway")))
    assert collect_sorted_rows(table.read()) == parse_rows("A a Gene")


def test_special_partition_values_round_trip(spark, table):
    kinds = [
        None,
        "",
        " ",
        "007",
        "7",
        "Gene ",
        "a/b=c%20",
        "G*[x]{y}",
        "é",
        "x" * 400,
        "null",
    ]
    records = [
        ("N", "n", kind)
        for kind in (*kinds, "__HIVE_DEFAULT_PARTITION__", "2020-01-01")
    ]
    table.append(create_df(spark, records, NODE_SCHEMA))
    assert collect_sorted_rows(table.read()) == sort_rows(records)


def test_edge_type_filter_prunes_partitions(spark, graph, tmp_path):
    graph_store = GraphStore(spark, tmp_path.as_uri())
    graph_store.edges.append(graph.edges)
    plan = get_executed_plan(graph_store.graph().edges.filter("metaedge = 'CtD'"))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all(
        "CtD" in scan.partition("PartitionFilters")[2] for scan in scans
    )


def test_upserts_are_compacted_when_limit_is_exceeded(spark, table, monkeypatch):
    monkeypatch.setattr(store, "MAX_LIVE_UPSERTS", 2)
    for name in "abc":
        table.upsert(nodes(spark, f"A {name} Gene; {name} {name} Gene"), tag=name)
    assert len(table.unused_folders()) == 3
    assert table.upsert(nodes(spark, "A again Gene"), tag="a") == 0
    assert collect_sorted_rows(table.read()) == parse_rows(
        "A c Gene; a a Gene; b b Gene; c c Gene"
    )


def test_bucketed_tables_preserve_rows_and_avoid_shuffle(graph, tmp_path):
    bucketed_graph = write_bucketed(graph, str(tmp_path), "arranged", buckets=4)
    assert collect_sorted_rows(bucketed_graph.nodes) == collect_sorted_rows(graph.nodes)
    assert collect_sorted_rows(bucketed_graph.edges) == collect_sorted_rows(graph.edges)
    assert "Exchange" not in get_executed_plan(
        bucketed_graph.edges.groupBy("source", "target").count()
    )
    assert "Exchange" not in get_executed_plan(
        bucketed_graph.nodes.groupBy("id").count()
    )


def test_pair_lookup_does_not_shuffle_bucketed_nodes(
    spark, graph, tmp_path, no_broadcast
):
    bucketed_graph = write_bucketed(graph, str(tmp_path), "looked_up", buckets=8)
    pairs_df = create_df(
        spark, [("C1", "D1"), ("C1", "D9")], "compound_id string, disease_id string"
    )
    result_df = look_up_pairs(bucketed_graph, pairs_df)
    plans_above_scans = get_executed_plan(result_df).split("looked_up_nodes")[:-1]
    assert plans_above_scans
    assert not any(
        "Exchange" in plan.rpartition("Join")[2] for plan in plans_above_scans
    )
    assert collect_sorted_rows(result_df.select("disease_name", "edge_rows")) == [
        (None, 0),
        ("flu", 3),
    ]


def test_publish_does_not_overwrite_existing_directory(graph, tmp_path):
    (tmp_path / "kept").write_text("kept")
    with pytest.raises(AnalysisException):
        publish(graph.nodes, str(tmp_path))
    assert (tmp_path / "kept").exists()


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_snapshots(
    spark, graph, tmp_path, settings
):
    with settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings({"spark.checkpoint.dir": str(tmp_path)}):
            assert scratch_path(spark, "job").startswith(str(tmp_path))
            outer_df = self_cleaning(lambda: materialize(materialize(graph.nodes)))()
            with scratch_scope():
                materialize(graph.edges)
                assert len(list(tmp_path.glob("*/snapshot-*"))) == 2
    assert len(list(tmp_path.glob("*/snapshot-*"))) == 1
    assert outer_df.count() == 17
