"""Cluster near-duplicate pairs into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.components import connected_components
from cartload.operators.joins import lookup
from cartload.runtime.scratch import materialize


def with_component_minimum(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Replace each node's ``first`` with the minimum value in its connected component.

    Args:
        nodes_df: A materialized DataFrame with one row per ``node``. Nulls in ``first`` are ignored.
        edges_df: Node pairs. Any edge set with the same components gives the same result.
    """
    components_df = connected_components(edges_df)
    component_min_df = (
        nodes_df.join(components_df, "node")
        .groupBy("component")
        .agg(F.min("first").alias("low"))
    )
    node_min_df = materialize(
        lookup(components_df, materialize(component_min_df), "component").drop(
            "component"
        )
    )
    joined_df = nodes_df.join(node_min_df, "node", "left")
    return joined_df.withColumn("first", F.coalesce("low", "first")).drop("low")
