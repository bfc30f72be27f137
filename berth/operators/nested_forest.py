"""Smaller forests read off a larger one.

A forest's first trees are a forest too, and a tree cut at some depth is a tree of that
depth: each of its nodes knows how many training rows of each class it holds. So one fitted
forest scores rows for every smaller tree count and depth.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from berth.sources.storage import checkpoint_root


def forest_nodes(model: RandomForestClassificationModel) -> list[dict[str, np.ndarray]]:
    """Each tree's nodes as arrays. Their number is bounded by the tree count and depth.

    The saved model is the only public form that has the class counts of inner nodes.
    """
    spark = SparkSession.active()
    path = os.path.join(checkpoint_root(spark), "forests", uuid.uuid4().hex)
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").select(
        "treeID", "id", "impurityStats", "leftChild", "rightChild", "split.*"
    )
    table = nodes.toPandas().sort_values(["treeID", "id"])
    categories = max(2, table.numCategories.max())
    trees = []
    for _, tree in table.groupby("treeID"):
        counts = np.stack(tree.impurityStats)
        goes_left = np.zeros((len(tree), categories), bool)
        threshold = np.zeros(len(tree))
        for place, (kinds, values) in enumerate(zip(tree.numCategories, tree.leftCategoriesOrThreshold)):
            if kinds > 0:
                goes_left[place, np.asarray(values, int)] = True
            elif len(values):
                threshold[place] = values[0]
        leaf = tree.leftChild.to_numpy() < 0
        own = np.arange(len(tree))
        left, right = np.where(leaf, own, tree.leftChild), np.where(leaf, own, tree.rightChild)
        # Of two categories, 0 and 1, one goes each way, as at a threshold between them.
        two = (tree.numCategories == 2).to_numpy()
        threshold[two] = 0.5
        swapped = two & goes_left[:, 1]
        left, right = np.where(swapped, right, left), np.where(swapped, left, right)
        trees.append({
            "feature": np.where(leaf, 0, tree.featureIndex), "threshold": threshold,
            "category": tree.numCategories.to_numpy() > 2, "goes_left": goes_left, "left": left, "right": right,
            "positive": counts[:, 1] / counts.sum(axis=1) if counts.shape[1] > 1 else np.zeros(len(tree)),
        })
    return trees


def positive_shares(trees: list[dict[str, np.ndarray]], rows: np.ndarray, grid: Sequence[tuple[int, int]]) -> np.ndarray:
    """The probability of class 1 for each row and (tree count, depth) of ``grid``."""
    depths = sorted({depth for _, depth in grid})
    totals = {depth: np.zeros(len(rows)) for depth in depths}
    shares = np.zeros((len(rows), len(grid)))
    every = np.arange(len(rows))
    for count, tree in enumerate(trees, 1):
        node = np.zeros(len(rows), int)
        for depth in range(depths[-1] + 1):
            if depth in totals:
                totals[depth] += tree["positive"][node]
            value = rows[every, tree["feature"][node]]
            left = value <= tree["threshold"][node]
            if tree["category"].any():
                category = tree["category"][node]
                left = np.where(category, tree["goes_left"][node, np.where(category, value, 0).astype(int)], left)
            node = np.where(left, tree["left"][node], tree["right"][node])
        for place, (size, depth) in enumerate(grid):
            if size == count:
                shares[:, place] = totals[depth] / count
    return shares


def nested_predictions(model: RandomForestClassificationModel, grid: Sequence[tuple[int, int]], features: str = "features") -> Column:
    """An array with the class, 0 or 1, that each forest of ``grid`` within ``model`` predicts."""
    trees = forest_nodes(model)

    @F.pandas_udf("array<int>")
    def predicted(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series([], dtype=object)
        return pd.Series(list((positive_shares(trees, np.stack(rows), grid) > 0.5).astype(np.int32)))

    return predicted(vector_to_array(F.col(features)))
