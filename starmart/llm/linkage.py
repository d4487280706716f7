"""Near-duplicate clustering. Each task reduces its edges to one per row, then Spark finds the connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from starmart.operators.graph import connected_components
from starmart.operators.joins import skew_join


class DisjointSets:
    """Vectorised union-find over the rows of a single task."""

    def __init__(self, size: int):
        self._root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing rows ``left[i]`` and ``right[i]``, for every i."""
        while True:
            left, right = self._root[left], self._root[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def smallest(self, ids: np.ndarray) -> np.ndarray:
        """Return the minimum of ``ids`` within each row's set."""
        min_ids = ids.copy()
        np.minimum.at(min_ids, self._root, ids)
        return min_ids[self._root]


def with_component_ids(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace the ``node`` column with ``component_id``, the smallest node reachable through ``edges`` ``(a, b)``."""
    components = connected_components(edges)
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    node_to_component = skew_join(components, component_ids, "component").drop(
        "component"
    )
    labelled = skew_join(df, node_to_component, "node", "left")
    return labelled.withColumn("component_id", coalesce("component_id", "node")).drop(
        "node"
    )
