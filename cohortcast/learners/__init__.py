"""Probabilistic classifiers that train on partitioned DataFrames.

Training data stays on the executors. Only aggregates and selected splits are collected to the driver, and neural
network weights are stored as a table.

Import the MLlib learners from ``cohortcast.learners.mllib``. They are not re-exported here, so that Python workers
do not have to load MLlib.
"""

from cohortcast.learners.base import (
    KEEP_ALL,
    Examples,
    Learner,
    Model,
    cross_validate,
    load_model,
)
from cohortcast.learners.boosting import BoostedModel, BoostedTrees
from cohortcast.learners.extra_trees import ExtraTrees
from cohortcast.learners.frequency import ClassFrequencies
from cohortcast.learners.net import NeuralNet
from cohortcast.learners.random_forest import RandomForest
from cohortcast.learners.stumps import BoostedStumps

__all__ = [
    "KEEP_ALL",
    "BoostedModel",
    "BoostedStumps",
    "BoostedTrees",
    "ClassFrequencies",
    "Examples",
    "ExtraTrees",
    "Learner",
    "Model",
    "NeuralNet",
    "RandomForest",
    "cross_validate",
    "load_model",
]
