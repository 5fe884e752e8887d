"""Store lifecycle tests: resumable loads, audit records, lookups, history and releases."""

import pytest

from medlattice import Graph, GraphStore
from medlattice.analysis.asking import query_disease
from medlattice.ingest.history import build_edge_history, edges_as_of
from medlattice.ingest.journal import load_resumably, read_journal
from medlattice.ingest.loads import load_checked
from medlattice.ingest.merges import compact_store, merge_feed
from medlattice.ingest.receipts import load_with_audit, get_audit_table
from medlattice.plans import loads
from medlattice.sources.lookup import index_store
from tests.samples import (
    edges,
    timestamp_at_minute,
    nodes,
    parse_rows,
    collect_sorted_rows,
    stopping_after_commits,
    create_updates_df,
    write_graph_files,
)


def test_interrupted_file_load_resumes_from_journal(spark, tmp_path):
    files = write_graph_files(
        tmp_path,
        "A a K; A b K; B b K",
        "A T B; B T X; X T X; B - B; B T B; A T A; B T A",
    )
    store = GraphStore(spark, str(tmp_path / "store"))

    def load():
        return load_resumably(store, *files, batch_records=2, commit_records=2)

    with stopping_after_commits(3), pytest.raises(RuntimeError, match="on purpose"):
        load()
    expected_journal = [
        (1, 2, 3, 2, 2, 1),
        (2, 4, 5, 2, 0, 2),
        (3, 6, 7, 2, 5, 0),
        (4, 8, 8, 1, 2, 0),
    ]
    assert (
        collect_sorted_rows(read_journal(store).drop("file_id")) == expected_journal[:2]
    )
    assert [load(), load()] == [7, 0]
    assert collect_sorted_rows(read_journal(store).drop("file_id")) == expected_journal
    assert (store.nodes.read().count(), store.relationships.read().count()) == (3, 9)


def test_large_files_are_restored_in_parts_and_journalled_as_one_file(
    spark, data_dir, database, tmp_path, monkeypatch
):
    monkeypatch.setattr(loads, "LINES_PER_PART", 170, raising=False)
    with stopping_after_commits(2), pytest.raises(RuntimeError, match="on purpose"):
        loads.resumable_file_load(spark, data_dir, str(tmp_path))
    parts = list(tmp_path.glob("delivery/*/edge_lines/*/*/*.txt"))
    assert max(part.read_bytes().count(b"\n") for part in parts) <= 171
    journal_df = loads.resumable_file_load(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(journal_df) == sorted(
        database.sql(loads.RESUMABLE_FILE_LOAD_SQL).fetchall()
    )


def test_audit_records_are_returned_and_persisted(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path))
    first_audit = load_with_audit(
        store, Graph(nodes(spark, "A a K"), edges(spark, "A T B; A T A"))
    )
    second_audit = load_with_audit(
        store, Graph(nodes(spark, "B b K; B c K"), edges(spark, "B T A"))
    )
    assert first_audit[2] == (1, "relationships", 2, 1, 1, 1)
    assert [record[2:] for record in second_audit] == [
        (2, 2, 0, 3),
        (1, 1, 0, 3),
        (1, 2, 0, 3),
    ]
    assert collect_sorted_rows(get_audit_table(store).read()) == sorted(
        first_audit + second_audit
    )


def test_compaction_deduplicates_repeated_checked_load(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        load_checked(store, *write_graph_files(tmp_path, "A a K; B b K", "A T B"))
    assert store.relationships.read().count() == 5
    compact_store(store)
    assert collect_sorted_rows(store.relationships.read()) == parse_rows(
        "A T B a K b K"
    )


def test_query_disease_skips_files_and_sees_updates_after_indexing(
    spark, graph, tmp_path, settings
):
    store = GraphStore(spark, str(tmp_path / "a store"))
    filler_df = spark.range(40_000).selectExpr(
        *(f"'x' || md5(string(id)) AS {name}" for name in ("source", "target", "id")),
        "elt(int(id % 4) + 1, 'DaG', 'CtD', 'AuG', 'CuG') AS metaedge",
        "'Side Effect' AS kind",
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for table, sample_df in (
            (store.nodes, graph.nodes),
            (store.edges, graph.edges),
        ):
            table.append(filler_df)
            table.append(sample_df)
    merge_feed(
        store.edges, create_updates_df(spark, "edge_updates", "1 1 1 remove C5 CuG G1")
    )
    index_store(store)
    merge_feed(
        store.nodes,
        create_updates_df(spark, "node_updates", "1 1 1 add A2 knee Anatomy"),
    )
    result_df, scan_stats = query_disease(spark, store.path, "D2")
    assert collect_sorted_rows(result_df) == parse_rows(
        "D2 CtD zeta; D2 DlA knee; D2 candidate alpha; D2 disease gout"
    )
    assert 0 < scan_stats.bytes_opened < scan_stats.bytes_stored / 20
    assert collect_sorted_rows(query_disease(spark, store.path, "C1")[0]) == []
    with pytest.raises(ValueError, match="empty"):
        query_disease(spark, "nowhere://store", "")


def test_edge_history_supports_point_in_time_queries(spark):
    feed = """
    1 5 5 add a T b; 2 10 99 remove a T b; 3 20 20 add a T b    # added while present; late removal
    4 10 10 add c T d; 5 10 10 remove c T d                     # undone at the same instant
    6 10 10 add e T f; 6 10 10 add e T f; 7 20 20 remove e T f; 8 1 1 add - T f
    """
    stored_df = edges(spark, "a T b; a T b; g T h; g - h")
    history_df = build_edge_history(
        stored_df, create_updates_df(spark, "edge_updates", feed)
    )
    assert collect_sorted_rows(history_df.drop("metaedge", "target")) == [
        ("a", 1, None, timestamp_at_minute(10)),
        ("a", 2, timestamp_at_minute(20), None),
        ("e", 1, timestamp_at_minute(10), timestamp_at_minute(20)),
        ("g", 1, None, None),
    ]
    assert collect_sorted_rows(
        edges_as_of(history_df, timestamp_at_minute(10))
    ) == parse_rows("e T f; g T h")
    assert collect_sorted_rows(
        edges_as_of(history_df, timestamp_at_minute(20))
    ) == parse_rows("a T b; g T h")


def test_graph_load_writes_store_and_counts_to_output_dir(spark, data_dir, tmp_path):
    relationships_df = loads.graph_load(spark, data_dir, str(tmp_path))
    store = GraphStore(spark, str(tmp_path / "store"))
    (counts,) = spark.read.json(str(tmp_path / "report")).collect()
    assert (
        counts.edges == relationships_df.count() == store.relationships.read().count()
    )
    assert counts.nodes == store.nodes.read().count()


@pytest.mark.parametrize(
    ("plan", "output", "edge_table"),
    [
        (loads.profiles_from_files, "profiles", "edges"),
        (loads.candidates_from_files, "candidates", "relationships"),
    ],
)
def test_file_based_plan_writes_result_and_load_counts(
    spark, data_dir, tmp_path, plan, output, edge_table
):
    result_df = plan(spark, data_dir, str(tmp_path))
    store = GraphStore(spark, str(tmp_path / "store"))
    (counts,) = spark.read.json(str(tmp_path / "report")).collect()
    assert result_df.count() == spark.read.parquet(str(tmp_path / output)).count() > 0
    assert counts.nodes == store.nodes.read().count() > 0
    assert counts.edges == getattr(store, edge_table).read().count() > 0
