"""Single-machine reference implementations of graph algorithms, used to validate the Spark jobs."""

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pandas as pd

Adjacency = dict[str, set[str]]


def build_adjacency(edges: Iterable[tuple[str, str]]) -> Adjacency:
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    return dict(neighbours)


def shortest_distances(neighbours: Adjacency, sources: Iterable[str]) -> dict[str, int]:
    distances = dict.fromkeys(sources, 0)
    queue = list(distances)
    for node in queue:
        for neighbour in neighbours.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def core_numbers(neighbours: Adjacency) -> dict[str, int]:
    remaining, cores, k = set(neighbours), {}, 0
    while remaining:
        low_degree = {
            node for node in remaining if len(neighbours[node] & remaining) <= k
        }
        cores |= dict.fromkeys(low_degree, k)
        remaining -= low_degree
        k += not low_degree
    return cores


def betweenness(neighbours: Adjacency) -> dict[str, float]:
    centrality = dict.fromkeys(neighbours, 0.0)
    for source in neighbours:
        hops = shortest_distances(neighbours, [source])
        predecessors = {
            node: [p for p in neighbours[node] if hops[p] < hops[node]] for node in hops
        }
        path_counts, dependency = {}, Counter()
        for node in hops:
            path_counts[node] = sum(path_counts[p] for p in predecessors[node]) or 1
        for node in reversed(hops):
            for p in predecessors[node]:
                dependency[p] += (
                    path_counts[p] / path_counts[node] * (1 + dependency[node])
                )
            centrality[node] += dependency[node] / 2 * (node != source)
    return centrality


def pagerank(ids: Iterable[str], links: Iterable[tuple[str, str]]) -> dict[str, float]:
    index = {node: n for n, node in enumerate(ids)}
    edges = {
        (index[a], index[b]) for a, b in links if a != b and a in index and b in index
    }
    sources, targets = np.array(list(edges), dtype=int).reshape(-1, 2).T
    n = len(index)
    out_degree = np.bincount(sources, minlength=n)
    score = np.full(n, 1 / n)
    for _ in range(300):
        received = np.bincount(
            targets, score[sources] / out_degree[sources], minlength=n
        )
        score = 0.15 / n + 0.85 * (received + score[out_degree == 0].sum() / n)
    return dict(zip(index, score, strict=True))


def modularity(neighbours: Adjacency, community: dict[str, str]) -> float:
    internal, degrees = 0, Counter()
    for node, adjacent in neighbours.items():
        internal += sum(
            community[neighbour] == community[node] for neighbour in adjacent
        )
        degrees[community[node]] += len(adjacent)
    return internal / degrees.total() - sum(
        (d / degrees.total()) ** 2 for d in degrees.values()
    )


def area_under_roc(positive: Iterable[float], negative: Iterable[float]) -> float:
    positive = list(positive)
    negative = list(negative)
    ranks = pd.Series(positive + negative).rank()
    u_statistic = ranks[: len(positive)].sum() - len(positive) * (len(positive) + 1) / 2
    return u_statistic / (len(positive) * len(negative))
