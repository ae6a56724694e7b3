"""MLlib ``Pipeline`` stages that wrap the library's encoders and learners.

These are standard estimators and models with params, so they can be tuned with ``CrossValidator`` and saved and loaded
as part of a pipeline. Names follow MLlib conventions.
"""

from cohortcast.ml.classifiers import (
    BoostedTreesClassifier,
    BoostedTreesModel,
    ClassifierModel,
    ExtraTreesClassifier,
    HashedForestClassifier,
    NeuralNetClassifier,
)
from cohortcast.ml.vocabulary import VocabularyIndexer, VocabularyIndexerModel

__all__ = [
    "BoostedTreesClassifier",
    "BoostedTreesModel",
    "ClassifierModel",
    "ExtraTreesClassifier",
    "HashedForestClassifier",
    "NeuralNetClassifier",
    "VocabularyIndexer",
    "VocabularyIndexerModel",
]
