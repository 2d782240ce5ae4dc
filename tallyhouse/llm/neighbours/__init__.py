"""Approximate nearest neighbours by inner product, using greedy search on an NN-descent graph."""

from tallyhouse.llm.neighbours.descent import NeighbourGraph, build_neighbour_graph
from tallyhouse.llm.neighbours.recall import measure_recall, search_with_recall
from tallyhouse.llm.neighbours.search import search_neighbours

__all__ = [
    "NeighbourGraph",
    "build_neighbour_graph",
    "measure_recall",
    "search_neighbours",
    "search_with_recall",
]
