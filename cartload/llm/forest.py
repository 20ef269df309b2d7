"""A random forest trained with Spark ML and evaluated with NumPy in Python tasks.

Scoring in the task that finds the candidates avoids joining predictions back to the documents.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees, as parallel arrays. A leaf is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive_share: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, averaged over all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.positive_share[nodes].mean(axis=1)


def train_forest(
    training_df: DataFrame, path: str, num_trees: int, max_depth: int, seed: int
) -> Forest:
    """Train on ``features`` (an array) and ``label`` (0 or 1), and save the model to a new path."""
    vectors_df = training_df.select(
        array_to_vector(F.col("features")).alias("features"), "label"
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    classifier.fit(vectors_df).save(path)
    return load_forest(training_df.sparkSession, path)


def load_forest(spark: SparkSession, path: str) -> Forest:
    """Load a saved model onto the driver. Its size is bounded by the tree count and depth."""
    rows = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    nodes = sorted(rows, key=lambda node: (node.treeID, node.id))
    index_by_id = {(node.treeID, node.id): index for index, node in enumerate(nodes)}

    def parse_node(index: int, node) -> tuple:
        return (
            max(node.split.featureIndex, 0),
            next(iter(node.split.leftCategoriesOrThreshold), 0.0),
            index_by_id.get((node.treeID, node.leftChild), index),
            index_by_id.get((node.treeID, node.rightChild), index),
            sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1),
        )

    roots = np.array([index for index, node in enumerate(nodes) if node.id == 0])
    return Forest(
        roots, *map(np.array, zip(*(parse_node(*item) for item in enumerate(nodes))))
    )
