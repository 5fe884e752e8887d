"""Check sample graph rankings, profiles, candidates and reports against hand-computed results."""

import pytest
from medlattice.analysis.evidence import path_counts
from medlattice.analysis.profiles import (
    disease_profiles,
    disease_subgraphs,
    export_profile_documents,
)
from medlattice.analysis.regulation import Regulation
from medlattice.analysis.reports import process_requests, candidate_reports
from medlattice.analysis.repurposing import (
    candidate_names,
    drug_combinations,
    new_indications,
    rule_recall,
    top_k_candidates,
    untreated_diseases,
)
from medlattice.operators.nodes import create_id_df
from medlattice.plans.profiles import disease_profile_lookup
from medlattice.sources.tables import SCHEMAS
from tests.samples import (
    EDGES,
    NODES,
    edges,
    get_executed_plan,
    create_df,
    timestamp_at_minute,
    parse_rows,
    collect_sorted_rows,
    create_sample_graph,
)

PROFILES = [
    ("D1", "flu", ["alpha"], ["alpha", "beta"], ["g1", "g2"], ["lung"]),
    ("D2", "gout", ["zeta"], [], [], ["joint"]),
    ("D3", "orphan", [], [], [], []),
    ("D4", "acne", [], ["zeta"], ["lung"], []),
]
CANDIDATES = parse_rows("D1 beta; D1 epsilon; D2 alpha; D2 epsilon")


def test_duplicate_rows_do_not_change_results(spark):
    duplicated_graph = create_sample_graph(
        spark, NODES + "- x Disease; D1 - Disease", EDGES + "- CtD D1; D1 DlA -"
    )
    assert collect_sorted_rows(disease_profiles(duplicated_graph)) == PROFILES
    assert collect_sorted_rows(candidate_names(duplicated_graph)) == CANDIDATES


@pytest.mark.parametrize("ids", [None, "D1", ["D2", "D3", "C1", "d1", " D1"], []])
def test_queries_filter_by_disease_ids(spark, graph, ids):
    selected_ids = [ids] if isinstance(ids, str) else ids
    id_filters = [ids] if ids is None else [ids, create_id_df(spark, ids)]
    for query, all_rows in (
        (disease_profiles, PROFILES),
        (candidate_names, CANDIDATES),
    ):
        expected = [
            row for row in all_rows if selected_ids is None or row[0] in selected_ids
        ]
        assert all(
            collect_sorted_rows(query(graph, id_filter)) == expected
            for id_filter in id_filters
        )


def test_disease_filter_propagates_across_hops_without_broadcast(graph, no_broadcast):
    assert collect_sorted_rows(
        Regulation.of(graph, "D2").effects.select("gene_id").distinct()
    ) == [("G1",)]
    assert collect_sorted_rows(candidate_names(graph, "D2")) == CANDIDATES[2:]
    assert collect_sorted_rows(disease_profiles(graph, "D1")) == PROFILES[:1]


@pytest.mark.parametrize(
    ("more_nodes", "more_edges", "names"),
    [
        ("", "C5 CtD D1", ["beta", "epsilon"]),
        ("", "C5 CtD D1; C8 CtD D1", ["beta"]),
        ("", "A1 AuG G1", ["beta", "epsilon", "gamma"]),
        ("C9 - Compound; C2 - Compound", "", [None, "beta", "epsilon"]),
        ("C9 iota Gene", "D1 DlA G3; G3 AdG G3", ["beta", "epsilon"]),
    ],
    ids=[
        "namesake stays",
        "both treat",
        "one path is enough",
        "nameless",
        "wrong kinds",
    ],
)
def test_candidate_rule(spark, more_nodes, more_edges, names):
    result_df = candidate_names(
        create_sample_graph(spark, more_nodes, more_edges), "D1"
    )
    assert collect_sorted_rows(result_df) == [("D1", name) for name in names]


@pytest.mark.parametrize("lookup", [disease_profile_lookup])
def test_lookup_validates_id_and_pushes_down_filter(spark, data_dir, lookup, settings):
    with pytest.raises(ValueError, match="empty"):
        lookup(spark, "/no/such/folder", "")
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan_lines = get_executed_plan(lookup(spark, data_dir)).splitlines()
    assert any(
        "graph_edges" in line and "EqualTo(source,Disease::DX:1)" in line
        for line in plan_lines
    )


def test_candidate_score_subtracts_aligned_genes(spark):
    ranked_df = top_k_candidates(
        create_sample_graph(spark, more_edges="C2 CdG G1; C8 CuG G1"), diseases="D1"
    )
    assert collect_sorted_rows(ranked_df.drop("disease_id")) == [
        (1, "C8", 2, 0, 2),
        (2, "C5", 1, 0, 1),
        (3, "C2", 1, 1, 0),
    ]


def test_drug_combinations_stop_when_no_genes_remain_to_cover(graph):
    expected = [("D1", 1, "C2", 1, 1), ("D1", 2, "C5", 1, 2), ("D2", 1, "C1", 1, 1)]
    assert collect_sorted_rows(drug_combinations(graph)) == expected


def test_profile_reports_and_rejected_requests(spark, tmp_path):
    requested_ids = ["D2", "D2", "D5", " ", "", None]
    rows = [
        (n, timestamp_at_minute(n), timestamp_at_minute(n), "profile", disease)
        for n, disease in enumerate(requested_ids)
    ]
    requests_df = create_df(spark, rows, SCHEMAS["disease_requests"])
    graph = create_sample_graph(spark, "D5 - Disease")
    results = process_requests(graph, requests_df, "profile", str(tmp_path))
    sections = "Palliative Drugs:\n\nCausing Genes:\n\n\nDisease Locations:\n"
    assert collect_sorted_rows(results.reports) == [
        (" ", False, "No results found for this disease ID.\n"),
        (
            "D2",
            True,
            f"Disease Name: gout\n\nTreating Drugs:\nzeta\n\n{sections}joint\n",
        ),
        ("D5", True, f"Disease Name: Unknown\n\nTreating Drugs:\n\n{sections}\n"),
    ]
    assert collect_sorted_rows(results.rejected.select("request_id")) == [(4,), (5,)]


def test_candidate_reports(spark, graph):
    assert collect_sorted_rows(
        candidate_reports(graph, create_id_df(spark, ["D1", "D3"], "disease_id"))
    ) == [
        ("D1", 2, "Compounds that can treat the new disease:\n\nbeta, epsilon"),
        ("D3", 0, "No compounds found for this disease.\n"),
    ]


def test_profile_documents_omit_null_fields(graph, tmp_path):
    export_profile_documents(graph, str(tmp_path / "documents"), "D2")
    assert "".join(file.read_text() for file in tmp_path.glob("documents/part-*")) == (
        '{"disease_id":"D2","disease_name":"gout",'
        '"treating_drugs":[{"metaedge":"CtD","drugs":["zeta"]}],'
        '"palliative_drugs":[],"disease_locations":["joint"]}\n'
    )


def test_rule_recall_and_untreated_diseases(graph):
    assert collect_sorted_rows(rule_recall(graph)) == [
        ("D1", 1, 4, 1, 1.0, 0.25),
        ("D2", 1, 2, 0, 0.0, 0.0),
        ("D3", 0, 0, 0, None, None),
        ("D4", 0, 0, 0, None, None),
    ]
    assert collect_sorted_rows(untreated_diseases(graph)) == [
        ("D3", "orphan", 0, 0, 0),
        ("D4", "acne", 1, 1, 0),
    ]


def test_new_indications_count_distinct_opposed_genes(spark):
    graph = create_sample_graph(
        spark, more_edges="C5 CdG G1; A1 AuG G1; C5 CuG G3; A2 AdG G3"
    )
    result_df = new_indications(graph).filter("compound_id IN ('C1', 'C5')")
    assert collect_sorted_rows(result_df) == [
        ("C1", 1, ["D2"]),
        ("C5", 2, ["D2", "D1"]),
    ]


def test_subgraph_includes_direct_and_anatomy_regulation_edges(graph):
    result_df = disease_subgraphs(graph, "D2").select(
        "hop", "source_name", "metaedge", "target_name"
    )
    assert collect_sorted_rows(result_df) == [
        (1, "gout", "DlA", "joint"),
        (1, "zeta", "CtD", "gout"),
        (2, "joint", "AdG", "g1"),
    ]


def test_counts_gene_interaction_and_analogue_paths(spark):
    edges_df = edges(
        spark, "C CbG g; E CbG g; D DaG g; D DaG h; h GiG g; C CsC E; E CtD D"
    )
    pairs_df = create_df(
        spark, [("C", "D"), ("C", "X")], "compound_id string, disease_id string"
    )
    path_columns = (
        "gene_paths",
        "weighted_gene_paths",
        "interaction_paths",
        "analogue_paths",
    )
    actual = collect_sorted_rows(
        path_counts(edges_df, pairs_df).select("disease_id", *path_columns)
    )
    assert actual == [("D", 1, pytest.approx(2**-0.5), 1, 1), ("X", 0, 0, 0, 0)]
