"""Tests that streaming results are correct despite batching, ordering, duplicates and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from medlattice import GraphStore, Tables
from medlattice.graph import union_nodes_and_edges
from medlattice.plans import streams
from medlattice.sources import store
from medlattice.streaming.alerts import CandidateAlerts
from medlattice.streaming.counts import ChangeCounts, CompoundDegrees, DrugHistogram
from medlattice.streaming.loads import (
    BatchedEdgeLoad,
    BufferedEdgeLoad,
    stream_in_batches,
)
from medlattice.streaming.profiles import DiseaseProfiles
from medlattice.streaming.requests import RequestService
from tests.comparison import assert_matches_sql
from tests.samples import (
    create_df,
    timestamp_at_minute,
    parse_rows,
    collect_sorted_rows,
    stopping_after_commits,
    create_updates_df,
)

UPDATE_FEEDS = ["node_updates", "edge_updates"]


def edge_load(spark, path, graph):
    graph_store = GraphStore(spark, f"{path}/store")
    graph_store.nodes.append(graph.nodes, tag="once")
    return BatchedEdgeLoad(graph_store, path)


# Job name -> (factory taking spark, path and graph; input tables; SQL for the expected result).
JOBS = {
    "edge load": (edge_load, ["graph_edges"], streams.LOAD_EDGES_BATCHED_SQL),
    "degrees": (
        lambda spark, path, graph: CompoundDegrees(spark, path, graph.edges),
        ["edge_updates"],
        streams.STREAM_COMPOUND_DEGREES_SQL,
    ),
    "histogram": (
        lambda spark, path, graph: DrugHistogram(spark, path),
        ["graph_edges"],
        streams.STREAM_DRUG_HISTOGRAM_SQL,
    ),
    "profiles": (DiseaseProfiles, UPDATE_FEEDS, streams.STREAM_DISEASE_PROFILES_SQL),
    "alerts": (CandidateAlerts, ["edge_updates"], streams.STREAM_NEW_CANDIDATES_SQL),
    "waiting edges": (
        lambda spark, path, graph: BufferedEdgeLoad(spark, path, graph.nodes),
        UPDATE_FEEDS,
        streams.STREAM_EDGES_AWAIT_NODES_SQL,
    ),
    "requests": (
        RequestService,
        ["disease_requests"],
        streams.STREAM_REQUEST_ANSWERS_SQL,
    ),
    "change counts": (
        lambda spark, path, graph: ChangeCounts(spark, path),
        ["edge_updates"],
        streams.STREAM_CHANGE_COUNTS_SQL,
    ),
}


def write_half_to_inbox(data_dir, inbox, table_name, half_index):
    """Write a random half of a table to the inbox. A feed's second half also replays some rows."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    indices = random.Random(table_name).sample(range(len(table)), len(table))
    duplicate_indices = (
        indices[:40] if half_index and table_name != "graph_edges" else []
    )
    folder = inbox / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.take(indices[half_index::2] + duplicate_indices),
        folder / f"{half_index}.parquet",
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_failure_after_every_commit(
    spark, data_dir, database, tmp_path, monkeypatch, name
):
    make_job, input_tables, expected_sql = JOBS[name]
    inbox = tmp_path / "inbox"
    commit = store.create_marker

    def run_job():
        feeds = [Tables(spark, str(inbox)).stream(table) for table in input_tables]
        job = make_job(spark, str(tmp_path / "job"), Tables(spark, data_dir).graph)
        return job.catch_up(
            union_nodes_and_edges(*feeds) if len(feeds) > 1 else feeds[0]
        )

    def commit_and_fail(*args):
        commit(*args)
        raise RuntimeError("stopped on purpose")

    for table in input_tables:
        write_half_to_inbox(data_dir, inbox, table, 0)
    run_job()
    for table in input_tables:
        write_half_to_inbox(data_dir, inbox, table, 1)
    monkeypatch.setattr(store, "create_marker", commit_and_fail)
    failure_count, result_df = 0, None
    while result_df is None:
        try:
            result_df = run_job()
        except StreamingQueryException as error:
            failure_count += 1
            assert "stopped on purpose" in str(error) and failure_count < 10
    assert failure_count > 0
    assert_matches_sql(result_df, database, expected_sql)


def test_loads_commit_per_batch_and_can_share_a_store(spark, graph, tmp_path):
    graph_store = GraphStore(spark, str(tmp_path / "store"))
    graph_store.nodes.append(graph.nodes)
    graph.edges.repartition(2).write.parquet(str(tmp_path / "edges"))
    stream = stream_in_batches(spark, str(tmp_path / "edges"), str(tmp_path / "parts"))
    loads = [
        BatchedEdgeLoad(graph_store, str(tmp_path / name))
        for name in ("one", "one", "other")
    ]
    for load in loads:
        load.catch_up(stream)
    assert [load.created for load in loads] == [26, 0, 26]
    assert len(list(tmp_path.glob("store/relationships/_commits/0*"))) == 4
    assert not (tmp_path / "parts").exists()


def test_batched_load_plan_resumes_from_output_dir(spark, data_dir, database, tmp_path):
    relationships = GraphStore(spark, str(tmp_path / "store")).relationships
    with stopping_after_commits(2), pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        streams.load_edges_batched(spark, data_dir, str(tmp_path))
    count_at_failure = relationships.read().count()
    for _ in range(2):
        result_df = streams.load_edges_batched(spark, data_dir, str(tmp_path))
        assert_matches_sql(result_df, database, streams.LOAD_EDGES_BATCHED_SQL)
    resumed_count = relationships.read().count() - count_at_failure
    assert count_at_failure > 0 and resumed_count > 0
    assert collect_sorted_rows(spark.read.json(str(tmp_path / "report"))) == [
        (0,),
        (resumed_count,),
    ]


def write_and_read_stream(spark, folder, table_name, text):
    create_updates_df(spark, table_name, text).write.mode("append").parquet(
        str(folder / f"{table_name}.parquet")
    )
    return Tables(spark, str(folder)).stream(table_name)


def test_edge_is_buffered_until_its_node_arrives(spark, graph, tmp_path):
    job = BufferedEdgeLoad(spark, str(tmp_path / "job"), graph.nodes)
    feeds = union_nodes_and_edges(
        write_and_read_stream(spark, tmp_path, "node_updates", "1 1 1 remove N - -"),
        write_and_read_stream(
            spark, tmp_path, "edge_updates", "1 2 2 add C1 CbG N; 2 3 3 add C1 CbG G1"
        ),
    )
    job.catch_up(feeds)
    assert collect_sorted_rows(job.waiting.read()) == parse_rows("C1 CbG N")
    write_and_read_stream(
        spark, tmp_path, "node_updates", "2 9 9 add N n Gene; 3 9 9 add G1 again Gene"
    )
    write_and_read_stream(spark, tmp_path, "edge_updates", "3 9 9 add C1 CbG G1")
    ready_df = job.catch_up(feeds).select("target", "ready_at")
    assert collect_sorted_rows(ready_df) == [
        ("G1", timestamp_at_minute(3)),
        ("N", timestamp_at_minute(9)),
    ]
    assert collect_sorted_rows(job.checked_graph().edges) == parse_rows(
        "C1 CbG G1; C1 CbG N"
    )
    assert collect_sorted_rows(job.waiting.read()) == []


def test_batch_write_size_is_independent_of_buffered_edge_count(spark, graph, tmp_path):
    job = BufferedEdgeLoad(spark, str(tmp_path / "job"), graph.nodes)
    write_and_read_stream(
        spark,
        tmp_path,
        "edge_updates",
        ";".join(f"{n} 1 1 add C1 CbG N{n}" for n in range(500)),
    )
    for batch in range(4):
        feeds = union_nodes_and_edges(
            write_and_read_stream(
                spark, tmp_path, "node_updates", f"{batch} 2 2 add N{batch} n Gene"
            ),
            write_and_read_stream(
                spark,
                tmp_path,
                "edge_updates",
                f"{500 + batch} 2 2 add C1 CbG M{batch}",
            ),
        )
        job.catch_up(feeds)
    assert [job.waiting.scan([folder]).count() for folder in job.waiting.folders()] == [
        500,
        2,
        2,
        2,
    ]
    assert (job.waiting.read().count(), job.ready.read().count()) == (500, 4)


def test_late_events_update_hourly_utc_window_using_rocksdb_state(
    spark, tmp_path, settings
):
    job = ChangeCounts(spark, str(tmp_path / "job"))
    on_time_updates = "1 5 65 add a T b; 2 600 600 add a T b"
    with settings({"spark.sql.session.timeZone": "Asia/Kolkata"}):
        job.catch_up(
            write_and_read_stream(spark, tmp_path, "edge_updates", on_time_updates)
        )
        counts_df = job.catch_up(
            write_and_read_stream(spark, tmp_path, "edge_updates", "3 59 700 add a T -")
        )
    actual = collect_sorted_rows(counts_df.select("hour_start", "additions", "late"))
    assert actual == [(timestamp_at_minute(0), 2, 1), (timestamp_at_minute(600), 1, 0)]
    assert "RocksDB" in (tmp_path / "job/checkpoint/offsets/1").read_text()


def test_request_service_returns_status_and_names_by_request_id(spark, graph, tmp_path):
    requests = parse_rows(
        "candidates D1; profile D2; candidates D3; profile C1; profile -; weather D1"
    )
    requests_df = create_df(
        spark,
        [(n, *request) for n, request in enumerate(requests)],
        "request_id long, question string, disease_id string",
    )
    requests_df.write.parquet(str(tmp_path / "disease_requests.parquet"))
    job = RequestService(spark, str(tmp_path / "job"), graph)
    assert collect_sorted_rows(
        job.catch_up(Tables(spark, str(tmp_path)).stream("disease_requests"))
    ) == [
        (0, "answered", 2),
        (1, "answered", 2),
        (2, "answered", 0),
        (3, "not_found", None),
        (4, "rejected", None),
        (5, "rejected", None),
    ]
    assert collect_sorted_rows(
        job.answer_to(1).select("metaedge", "name")
    ) == parse_rows("CtD zeta; DlA joint")
