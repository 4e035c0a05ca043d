"""Brute-force reference implementations of the distributed algorithms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable


def build_adjacency(edges: Iterable[tuple]) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def component_labels(edges: Iterable[tuple]) -> dict:
    """Map each vertex to the smallest vertex in its connected component."""
    graph, labels = build_adjacency(edges), {}
    for start in sorted(graph):
        stack = [start]
        while stack:
            vertex = stack.pop()
            if vertex not in labels:
                labels[vertex] = start
                stack.extend(graph[vertex])
    return labels
