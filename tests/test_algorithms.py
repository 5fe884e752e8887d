"""Tests comparing graph algorithms with brute-force results on synthetic edge-case graphs."""

import itertools
import random
from collections import Counter

import pytest

from medlattice.algorithms.cohesion import core_numbers, propagate_labels, triangles
from medlattice.algorithms.components import connected_components, name_groups
from medlattice.algorithms.network import Network
from medlattice.algorithms.proximity import set_distances
from medlattice.algorithms.walks import pagerank, walk_with_restart
from medlattice.operators.edges import undirected_links
from medlattice.operators.nodes import create_id_df
from medlattice.operators.sketches import (
    degree_quantiles,
    two_hop_reach,
    type_cardinalities,
)
from medlattice.sources.tables import EDGE_SCHEMA
from tests import brute_force
from tests.samples import edges, create_df, sort_rows, collect_sorted_rows


def generate_edge_case_pairs():
    """Generate the node pairs of a test graph.

    The graph has a dense core with two hubs, a long chain, a disconnected component, a self-loop,
    a duplicate edge and a reversed edge.
    """
    rng = random.Random(7)
    core_nodes = [f"n{n:02}" for n in range(40)]
    chain = ["n00", *(f"t{n:02}" for n in range(9))]
    return [
        *(tuple(rng.sample(core_nodes, 2)) for _ in range(70)),
        *((node, hub) for hub in ("hub", "Hub") for node in rng.sample(core_nodes, 24)),
        *itertools.pairwise(chain),
        *[("x", "y"), ("y", "x"), ("x", "y"), ("y", ""), ("", "x"), ("loop", "loop")],
    ]


PAIRS = generate_edge_case_pairs()
NEIGHBOURS = brute_force.build_adjacency(PAIRS)


def create_edges_df(spark, pairs):
    rows_with_nulls = [(None, "T", "hub"), ("hub", "T", None), ("hub", None, "x")]
    return create_df(
        spark, [(a, "T", b) for a, b in pairs] + rows_with_nulls, EDGE_SCHEMA
    )


@pytest.fixture(scope="module")
def links(spark):
    return undirected_links(create_edges_df(spark, PAIRS))


@pytest.fixture(scope="module")
def network(links):
    """Yield a network with a chunk size small enough to split both hubs' adjacency lists."""
    with Network(links, neighbours_per_piece=10) as chunked_network:
        yield chunked_network


def test_split_hub_sends_one_message_to_each_neighbour_and_itself(network):
    messages_df = network.send(network.degrees.filter("id = 'hub'"))
    assert collect_sorted_rows(messages_df) == sort_rows(
        (n, 24, 24, n == "hub") for n in {"hub", *NEIGHBOURS["hub"]}
    )


def test_triangles(links):
    def count_triangles(node):
        return sum(
            b in NEIGHBOURS[a] for a, b in itertools.combinations(NEIGHBOURS[node], 2)
        )

    expected = sort_rows(
        (node, len(neighbours), count_triangles(node))
        for node, neighbours in NEIGHBOURS.items()
    )
    assert collect_sorted_rows(triangles(links).drop("clustering")) == expected


def test_core_numbers(network):
    actual = dict(collect_sorted_rows(core_numbers(network).drop("degree")))
    assert actual == brute_force.core_numbers(NEIGHBOURS)


def test_core_numbers_on_dense_network(spark):
    pairs = [
        *itertools.combinations([f"k{n}" for n in range(40)], 2),
        ("k0", "hub"),
        *PAIRS,
    ]
    with Network(undirected_links(create_edges_df(spark, pairs))) as dense_network:
        actual = dict(collect_sorted_rows(core_numbers(dense_network).drop("degree")))
    assert actual == brute_force.core_numbers(brute_force.build_adjacency(pairs))


def test_walk_with_restart(spark, network):
    seed_weights = weights = Counter({"t08": 0.5, "x": 0.5})
    for _ in range(7):
        contributions = {
            node: weights[node] / len(neighbours)
            for node, neighbours in NEIGHBOURS.items()
        }
        inflow = {
            node: sum(map(contributions.get, neighbours))
            for node, neighbours in NEIGHBOURS.items()
        }
        weights = {
            node: 0.3 * seed_weights[node] + 0.7 * inflow[node] for node in NEIGHBOURS
        }
    result_df = walk_with_restart(
        network, create_id_df(spark, [*seed_weights, "loop"]), restart=0.3, steps=7
    )
    assert dict(collect_sorted_rows(result_df.drop("is_seed"))) == pytest.approx(
        dict(+Counter(weights))
    )


def test_pagerank_with_dangling_nodes_cycles_and_isolated_nodes(spark):
    ids = [*NEIGHBOURS, "loop", "alone"]
    pairs = [*PAIRS, ("n01", "unlisted")]
    result_df = pagerank(
        create_df(spark, [(node,) for node in [*ids, None, "hub"]], "id string"),
        create_df(spark, pairs, "id string, neighbour string"),
    )
    assert dict(collect_sorted_rows(result_df)) == pytest.approx(
        brute_force.pagerank(ids, pairs), rel=0.01
    )


def test_pagerank_converges_on_closed_cycles_with_inbound_links(spark):
    pairs = [
        (f"{size}/{n}", f"{size}/{(n + 1) % size}")
        for size in (7, 50)
        for n in range(size)
    ]
    pairs += [(f"{size}/feeder{n}", f"{size}/0") for size in (7, 50) for n in range(10)]
    ids = [source for source, _ in pairs]
    result_df = pagerank(
        create_id_df(spark, ids), create_df(spark, pairs, "id string, neighbour string")
    )
    assert dict(collect_sorted_rows(result_df)) == pytest.approx(
        brute_force.pagerank(ids, pairs), rel=0.01
    )


def test_set_distances_does_not_materialize_hub_node_cross_product(spark, written):
    hubs, leaves = range(16), range(40)
    pairs = [(f"h{hub}", f"{hub}/{leaf}") for hub in hubs for leaf in leaves]
    pairs += [("h0", f"h{hub}") for hub in hubs]
    adjacency = brute_force.build_adjacency(pairs)
    query_pairs = [(node, target) for node in adjacency for target in ("h3", "0/0")]
    members = [(node, node) for node in adjacency]
    result_df = set_distances(
        create_df(spark, query_pairs, "a string, b string"),
        create_df(spark, members, "a string, id string"),
        create_df(spark, members, "b string, id string"),
        undirected_links(create_edges_df(spark, pairs)),
        radius=3,
    )
    distances = {
        node: brute_force.shortest_distances(adjacency, [node])
        for node in ("h3", "0/0")
    }
    assert collect_sorted_rows(result_df) == sort_rows(
        (a, b, distances[b][a] if distances[b][a] <= 3 else None)
        for a, b in query_pairs
    )
    assert max(df.count() for df in written) < len(hubs) * len(adjacency) / 4


def test_connected_components_on_long_chain_and_disconnected_nodes(spark):
    chain = [f"c{n:03}" for n in random.Random(1).sample(range(200), 200)]
    pairs = [
        *itertools.pairwise(chain),
        ("y", "x"),
        ("x", "absent"),
        ("absent", "z"),
        ("z", "z"),
    ]
    result_df = connected_components(
        create_id_df(spark, [*chain, "x", "y", "z"]),
        create_df(spark, pairs, "id string, neighbour string"),
    )
    small_component_rows = [("x", "x", 2), ("y", "x", 2), ("z", "z", 1)]
    assert (
        collect_sorted_rows(result_df)
        == sort_rows((node, "c000", 200) for node in chain) + small_component_rows
    )


def test_label_propagation_separates_cliques_sharing_a_hub(spark):
    cliques = [[f"{group}{n}" for n in range(6)] for group in "abcdefgh"]
    pairs = [
        pair
        for clique in cliques
        for pair in itertools.combinations([*clique, "zhub"], 2)
    ]
    with Network(undirected_links(create_edges_df(spark, pairs))) as clique_network:
        result_df = (
            name_groups(propagate_labels(clique_network))
            .filter("id != 'zhub'")
            .drop("group_size")
        )
    assert collect_sorted_rows(result_df) == [
        (node, clique[0]) for clique in cliques for node in clique
    ]


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_set_distances(spark, links, radius):
    rng = random.Random(radius)
    node_ids = [*NEIGHBOURS, "unlinked"]
    node_sets = dict(
        enumerate(
            [[node] for node in node_ids] + [rng.sample(node_ids, 3) for _ in range(9)]
        )
    )
    members = [(set_id, node) for set_id, nodes in node_sets.items() for node in nodes]
    pairs = list(itertools.product(node_sets, [*node_sets, -1]))

    def get_expected_distance(a, b):
        distances = brute_force.shortest_distances(NEIGHBOURS, node_sets[a])
        return min(
            (
                distances[n]
                for n in node_sets.get(b, ())
                if distances.get(n, 99) <= radius
            ),
            default=None,
        )

    result_df = set_distances(
        create_df(spark, pairs, "a int, b int"),
        create_df(spark, members, "a int, id string"),
        create_df(spark, members, "b int, id string"),
        links,
        radius,
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (a, b, get_expected_distance(a, b)) for a, b in pairs
    )


def test_two_hop_reach_is_exact_on_small_network(links):
    def count_reachable(node):
        return sum(
            hops <= 2
            for hops in brute_force.shortest_distances(NEIGHBOURS, [node]).values()
        )

    expected = sort_rows(
        (node, len(neighbours), count_reachable(node))
        for node, neighbours in NEIGHBOURS.items()
    )
    assert collect_sorted_rows(two_hop_reach(links)) == expected


def test_sketches_are_exact_on_small_input(spark):
    edges_df = edges(
        spark, "a T x; a T x; a T y; a T a; b T x; c T x; - T x; a - x; a t x"
    )
    assert collect_sorted_rows(type_cardinalities(edges_df)) == [
        ("T", 6, 3, 3, 5),
        ("t", 1, 1, 1, 1),
    ]
    assert collect_sorted_rows(degree_quantiles(edges_df).filter("metaedge = 'T'")) == [
        ("T", "in", 3, 1, 3, 3, 3),
        ("T", "out", 3, 1, 3, 3, 3),
    ]


def test_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    edges_df = spark.range(100_000, numPartitions=1).selectExpr(
        "string(id % 40000) AS source", "'T' AS metaedge", "string(id) AS target"
    )
    ((_, row_count, *estimates),) = collect_sorted_rows(type_cardinalities(edges_df))
    assert estimates == pytest.approx([40_000, 100_000, 100_000], rel=0.03)
    duplicated_result_df = type_cardinalities(edges_df.union(edges_df).repartition(7))
    assert collect_sorted_rows(duplicated_result_df) == [
        ("T", 2 * row_count, *estimates)
    ]


def test_network_results_are_unchanged_after_clearing_cache(spark, links):
    with Network(links) as network:
        expected = collect_sorted_rows(network.send(network.degrees))
        spark.catalog.clearCache()
        assert collect_sorted_rows(network.send(network.degrees)) == expected
