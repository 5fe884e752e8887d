"""Tests for the machine learning jobs on synthetic graphs with known ground truth."""

import datetime
import itertools

import numpy as np
import pytest

from medlattice import Graph
from medlattice.learning.families import cluster_diseases
from medlattice.learning.outcomes import score_candidates, score_later_trials
from medlattice.learning.targets import publish_recommendations
from medlattice.sources.tables import EDGE_SCHEMA, NODE_SCHEMA, SCHEMAS
from tests.samples import edges, create_df, collect_sorted_rows, create_updates_df

GROUPS = range(12)
CUTOFF = datetime.date(2024, 1, 1)
BEFORE_CUTOFF = datetime.date(2023, 12, 31)
NODE_KINDS = {"A": "Anatomy", "C": "Compound", "D": "Disease", "G": "Gene"}


@pytest.fixture(scope="module")
def planted(spark):
    """Build a graph of groups, each with two diseases, an anatomy, a compound and four genes.

    One additional gene is shared by all groups.
    """
    edge_rows = [(None, "CbG", "Gall"), ("D0a", "DaG", None), ("D0a", None, "Gall")]
    for n in GROUPS:
        edge_rows += [(f"D{n}{suffix}", "DlA", f"A{n}") for suffix in "aab"]
        for gene in [*(f"G{n}.{m}" for m in range(4)), "Gall"]:
            edge_rows += [
                (f"A{n}", "AdG", gene),
                (f"C{n}", "CuG", gene),
                (f"C{n}", "CbG", gene),
            ]
            edge_rows += [(f"D{n}{suffix}", "DaG", gene) for suffix in "ab"]
    ids = {
        endpoint
        for source, _, target in edge_rows
        for endpoint in (source, target)
        if endpoint
    } | {"Dalone"}
    node_rows = [(node, node.lower(), NODE_KINDS[node[0]]) for node in ids] + [
        (None, "x", "Disease")
    ]
    return Graph(
        create_df(spark, node_rows, NODE_SCHEMA),
        create_df(spark, edge_rows, EDGE_SCHEMA),
    )


def trials(spark, flip_holdout_labels=False):
    """Create trial labels that are positive when the compound and disease share a group.

    Trials of the 'b' diseases are dated at the cutoff, so they are held out from training.
    """
    rows = [
        (None, "D0a", 1, CUTOFF),
        ("Cnew", "Dnew", None, CUTOFF),
        ("C0", "D0a", None, BEFORE_CUTOFF),
    ]
    for c, d in itertools.product(GROUPS, repeat=2):
        rows.append((f"C{c}", f"D{d}a", int(c == d), BEFORE_CUTOFF))
        rows.append((f"C{c}", f"D{d}b", int((c == d) != flip_holdout_labels), CUTOFF))
    return create_df(
        spark, [(n, *row) for n, row in enumerate(rows)], SCHEMAS["treatment_labels"]
    )


def test_holdout_labels_do_not_leak_into_scores(spark, planted, tmp_path):
    scores = collect_sorted_rows(
        score_later_trials(planted, trials(spark), CUTOFF, str(tmp_path / "a"))
    )
    flipped_df = score_later_trials(
        planted, trials(spark, True), CUTOFF, str(tmp_path / "b")
    )
    assert len(scores) == len(GROUPS) ** 2 + 1
    assert collect_sorted_rows(flipped_df) == scores
    reports = [spark.read.json(str(tmp_path / run / "quality")).first() for run in "ab"]
    assert [report.area_under_roc for report in reports] == [1, 0]


def test_trial_scores_default_to_half_without_training_data(spark, planted, tmp_path):
    scored_df = score_later_trials(planted, trials(spark), BEFORE_CUTOFF, str(tmp_path))
    assert collect_sorted_rows(scored_df.select("score").distinct()) == [(0.5,)]


def is_same_group(row):
    return row.disease_id[1:-1] == row.compound_id[1:]


def test_same_group_candidates_score_highest(spark, planted, tmp_path):
    scored_rows = score_candidates(
        planted, trials(spark), CUTOFF, str(tmp_path)
    ).collect()
    assert len(scored_rows) == 2 * len(GROUPS) ** 2
    assert all((row.score > 0.5) == is_same_group(row) for row in scored_rows)


def test_diseases_with_identical_neighbours_cluster_together(planted):
    cluster_by_disease = {
        row.disease_id: row for row in cluster_diseases(planted, hallmarks=2).collect()
    }
    assert cluster_by_disease.pop("Dalone")[2:] == ("Dalone", 1, [])
    for disease_id, row in cluster_by_disease.items():
        group = disease_id[1:-1]
        assert row[2:] == (f"D{group}a", 2, [f"a{group}", f"g{group}.0"])


def test_held_out_binding_is_recommended_first(spark, planted, tmp_path):
    train_edges_df = planted.edges.subtract(edges(spark, "C9 CbG G9.3")).union(
        edges(spark, "C1 CbG G9.3")
    )
    updates_df = create_updates_df(
        spark, "edge_updates", "1 1 1 add C9 CbG G9.3; 2 1 1 add C9 CbG Gall"
    )
    recommendations_df = publish_recommendations(
        train_edges_df, updates_df, str(tmp_path), k=3
    )
    assert recommendations_df.count() == 3 * len(GROUPS)
    assert (
        recommendations_df.filter("compound_id = 'C9' AND place = 1").first().gene_id
        == "G9.3"
    )
    report = spark.read.json(str(tmp_path / "quality")).first()
    assert (report.later_bindings, report.learned_share, report.most_bound_share) == (
        1,
        1,
        0,
    )


def test_recommends_fewer_than_k_only_when_candidate_genes_are_exhausted(
    spark, tmp_path
):
    train_edges_df = edges(
        spark, "C1 CbG G1; C1 CbG G2; C1 CbG G3; C2 CbG G1; C2 CuG G7; C3 CuG G1"
    )
    recommendations_df = publish_recommendations(
        train_edges_df, create_updates_df(spark, "edge_updates", ""), str(tmp_path)
    )
    assert collect_sorted_rows(recommendations_df.drop("score")) == [
        ("C2", 1, "G2"),
        ("C2", 2, "G3"),
    ]
