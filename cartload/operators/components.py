"""Connected components by iterative graph contraction.

In each iteration, every task finds the components within its partition of the edges, and each node
is merged into the neighbour with the lowest random priority that any task found for it. An
iteration is expected to remove at least a quarter of the nodes, so even a long chain takes only
O(log n) iterations (Boegeholz et al., "In-database connected component analysis", 2020). Edges are
hash-partitioned, so the edges of a high-degree node are distributed across all tasks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.joins import lookup
from cartload.runtime.scratch import materialize
from cartload.runtime.tasks import map_partitions

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge to another with a ``component``, a member node's id.

    ``edges`` has two columns of the same type. Edge direction and duplicates are ignored.
    """
    edges = _distinct_edges(edges)
    mappings = []
    while (edge_count := edges.count()) > edges_per_task:
        partitioned_df = edges.repartition(
            math.ceil(edge_count / edges_per_task), "a", "b"
        )
        targets_df = materialize(_merge_targets(partitioned_df, seed=len(mappings)))
        mappings.append(targets_df)
        for side in edges.columns:
            edges = lookup(
                edges, targets_df.toDF(side, f"merged_{side}"), side, "inner"
            )
        edges = _distinct_edges(edges.select("merged_a", "merged_b"))

    # The remaining edges fit in a single task, so one more iteration resolves them completely.
    labels_df = materialize(
        _propose_merge_targets(edges.coalesce(1), seed=len(mappings)).drop("priority")
    )
    for mapping_df in reversed(mappings):
        joined_df = lookup(
            mapping_df, labels_df.toDF("component", "final"), "component"
        )
        final_label = F.coalesce("final", "component").alias("component")
        labels_df = materialize(joined_df.select("node", final_label))
    return labels_df


def find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map each node 0, 1, 2, ... to the lowest node in its component, given edges (a[i], b[i])."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _distinct_edges(edges: DataFrame) -> DataFrame:
    src, dst = edges.columns
    no_loops_df = edges.where(F.col(src) != F.col(dst))
    canonical_df = no_loops_df.select(
        F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    )
    return materialize(canonical_df.distinct())


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    target = F.min_by("component", F.struct("priority", "component"))
    return (
        _propose_merge_targets(edges, seed)
        .groupBy("node")
        .agg(target.alias("component"))
    )


def _propose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    priorities = {
        f"priority_{side}": F.xxhash64(F.lit(seed), side) for side in edges.columns
    }
    node_type = edges.schema["a"].dataType.simpleString()
    return map_partitions(
        edges.withColumns(priorities),
        _find_local_components,
        f"node {node_type}, component {node_type}, priority bigint",
    )


def _find_local_components(edges: pa.Table) -> pa.Table:
    """Map each node to the lowest-priority node reachable through these edges."""
    endpoints = pa.concat_arrays([*edges["a"].chunks, *edges["b"].chunks])
    priorities = np.concatenate(
        [edges["priority_a"].to_numpy(), edges["priority_b"].to_numpy()]
    )
    # Assign ids in priority order, so that the lowest id is also the lowest-priority node.
    order = np.argsort(priorities)
    encoded = endpoints.take(order).dictionary_encode()
    node_ids = np.empty(len(endpoints), np.int64)
    node_ids[order] = encoded.indices
    root = find_component_roots(*np.split(node_ids, 2), len(encoded.dictionary))

    priority = np.empty(len(root), np.int64)
    priority[node_ids] = priorities
    nodes = encoded.dictionary
    return pa.table(
        {"node": nodes, "component": nodes.take(root), "priority": priority[root]}
    )
