"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, greatest, least

from ebbline.operators.joins import join_lookup
from ebbline.session import materialize

_CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node id in its connected component.

    Each iteration contracts every partition's edges into stars, then applies pointer jumping: if a
    star's center has a parent, its children are reassigned to that parent. This halves the tree
    depth and repeats until only disjoint stars remain. Edges are partitioned by their larger
    endpoint to avoid skew, so a large component is never collected in its center's partition.

    Args:
        edges: Edge list with two long columns of node ids.

    Returns:
        A DataFrame with ``node`` and ``component`` columns.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node")
        star_edges = materialize(
            sorted_edges.mapInArrow(_contract_edges, "node long, parent long")
        )
        # Give each parent a self-loop, so one that also has another parent shows as unconverged.
        parents = materialize(
            star_edges.select(explode(array("node", "parent")).alias("node"), "parent")
            .groupBy("node")
            .agg(F.min("parent").alias("component"), F.max("parent").alias("highest"))
        )
        unconverged_nodes = parents.filter("component < highest")
        if unconverged_nodes.count() == 0:
            return parents.select("node", "component")
        parent_updates = unconverged_nodes.filter("node = highest").selectExpr(
            "node AS parent", "component"
        )
        joined_edges = join_lookup(star_edges, parent_updates, ["parent"], "left")
        edges = joined_edges.select(
            "node", coalesce("component", "parent").alias("parent")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars in chunks of bounded size. The input must be sorted by node."""
    edge_buffer = []
    for batch in batches:
        edge_buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(chunk.shape[1] for chunk in edge_buffer) >= _CHUNK_EDGES:
            star_edges = _to_star_edges(np.hstack(edge_buffer))
            # Carry over the last node, which may have more edges in the next batch.
            edge_buffer = [star_edges[:, -1:]]
            yield pa.record_batch(list(star_edges[:, :-1]), ["node", "parent"])
    if edge_buffer:
        yield pa.record_batch(
            list(_to_star_edges(np.hstack(edge_buffer))), ["node", "parent"]
        )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to its component's smallest node, sorted by node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return np.stack((nodes[children], nodes[roots[children]]))
