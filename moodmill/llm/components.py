"""Connected components, computed locally on arrays or distributed over an edge DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.frames import checkpoint_and_clean_shuffle
from moodmill.llm.skew import with_group_minimum
from moodmill.sources.storage import SharedPath


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union node pairs in place. ``roots`` maps each node to the smallest node in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def find_connected_components(
    edges: DataFrame, checkpoint_dir: SharedPath
) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges with ``high`` > ``low``.

    The root is the smallest node in a component and has no row of its own. Large-star and
    small-star steps (Kiveris et al., 2014) alternate until every component is a star. The edge
    count never grows. This takes about log n iterations, each written to ``checkpoint_dir``.
    """
    edges = checkpoint_and_clean_shuffle(edges.distinct(), checkpoint_dir)
    while not _is_star_forest(edges):
        edges = checkpoint_and_clean_shuffle(
            _small_star(_large_star(edges)), checkpoint_dir
        )
    return edges.selectExpr("high AS node", "low AS root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_flags = by_node.agg(
        F.expr("count(*) > 1 AND min(neighbour) < node AS is_inner")
    )
    return node_flags.filter("is_inner").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_group_minimum(_symmetrize_edges(edges), "node", "neighbour")
        .filter("neighbour > node")
        .selectExpr("neighbour AS high", "least(node, minimum) AS low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        with_group_minimum(edges, "high", "low")
        .selectExpr("if(low = minimum, high, low) AS high", "minimum AS low")
        .distinct()
    )
