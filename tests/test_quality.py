"""Tests for data quality checks and suggested repairs, using synthetic bad ids, types and names."""

import pytest

from medlattice import Graph
from medlattice.analysis.repairs import suggest_edge_repairs, find_name_variants
from medlattice.sources.tables import EDGE_SCHEMA, NODE_SCHEMA, SCHEMAS
from tests.samples import edges, create_df, nodes, parse_rows, collect_sorted_rows

STORED_NODES = (
    "C c Compound; C c Compound; G g Gene; G g Disease; U u -; Xy x Gene; xY x Gene"
)


@pytest.fixture(scope="module")
def edge_types(spark):
    rows = [
        ("CbG", "Compound", "binds", "Gene", True),
        ("GiG", "Gene", "meets", "Gene", False),
    ]
    return create_df(spark, rows, SCHEMAS["edge_types"])


def test_suggests_only_unambiguous_repairs(spark, edge_types):
    edge_rows = [
        (" c", "CbG ", "G"),
        *parse_rows("G CbG C; G CbG C; g GiG Xy; C CbG xy; C CbG G"),
    ]
    graph = Graph(nodes(spark, STORED_NODES), create_df(spark, edge_rows, EDGE_SCHEMA))
    assert collect_sorted_rows(suggest_edge_repairs(graph, edge_types)) == [
        (" c", "CbG ", "G", 1, "C", "CbG", "G", False),
        ("G", "CbG", "C", 2, "C", "CbG", "G", True),
        ("g", "GiG", "Xy", 1, "G", "GiG", "Xy", False),
    ]


def test_name_variants_match_ignoring_case_whitespace_and_unicode_form(spark):
    variants = [" CAFÉ AU", "café au", "café  au"]
    rows = [("N", name, "Gene") for name in [*variants, variants[0], "cafe au", None]]
    rows += [("M", variants[0], "Disease"), (None, "Cafe au", "Gene")]
    assert collect_sorted_rows(
        find_name_variants(create_df(spark, rows, NODE_SCHEMA))
    ) == [("Gene", variants, 4)]
