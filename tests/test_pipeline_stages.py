"""Tests that the encoders and learners work with MLlib pipelines, tuning and persistence."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import functions as F

from cohortcast.learners import BoostedTrees, ExtraTrees, RandomForest
from cohortcast.learners.mllib import to_mllib_vector
from cohortcast.ml import (
    BoostedTreesClassifier,
    ClassifierModel,
    ExtraTreesClassifier,
    HashedForestClassifier,
    NeuralNetClassifier,
    VocabularyIndexer,
)
from cohortcast.operators.design_matrix import one_hot_matrix
from cohortcast.storage import materialize, create_small_df
from tests.toy import CLASSES, FEATURES, FOLD, NET, compute_log_loss, probabilities

BOOSTER = BoostedTrees(
    depth=2, rate=0.6, max_rounds=3, patience=None, feature_share=1.0
)


@pytest.fixture(scope="module")
def rows(examples):
    return examples.rows.selectExpr(
        "*", "double(ascii(target) - ascii('a')) AS label", "fold = 0 AS held_out"
    )


@pytest.fixture(scope="module")
def assembled(rows):
    return materialize(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    )


def extract_probabilities(predictions_df):
    return probabilities(
        predictions_df.withColumn("probability", vector_to_array("probability"))
    )


def test_pipeline_with_indexer_and_booster_fits_saves_and_loads(
    spark, examples, rows, tmp_path
):
    rows = rows.withColumn("name", F.expr("concat('kind ', kind)"))
    stages = [
        VocabularyIndexer(
            inputCols=["name", "size"], outputCols=["name_code", "size_code"]
        ),
        VectorAssembler(
            inputCols=["name_code", "size_code", "noise"], outputCol="features"
        ),
        BoostedTreesClassifier.like(BOOSTER, validationIndicatorCol="held_out"),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "pipeline"))
    pipeline = Pipeline.load(str(tmp_path / "pipeline"))
    assert pipeline.getStages()[-1].learner() == BOOSTER
    pipeline.fit(rows).save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))

    booster = loaded_model.stages[-1]
    reference_model = BOOSTER.fit(replace(examples, classes=CLASSES[:3]), [0])
    scored_df = loaded_model.transform(rows)
    assert scored_df.columns == [
        *rows.columns,
        "name_code",
        "size_code",
        "features",
        "probability",
        "prediction",
    ]
    expected = probabilities(reference_model.predict(rows))
    np.testing.assert_allclose(extract_probabilities(scored_df), expected)
    assert [
        row.prediction for row in scored_df.orderBy("id").collect()
    ] == expected.argmax(axis=1).tolist()
    first_round_df = loaded_model.transform(rows, {booster.roundLimit: 1})
    np.testing.assert_allclose(
        extract_probabilities(first_round_df),
        probabilities(reference_model.first_rounds(1).predict(rows)),
    )
    assert (booster.numClasses, booster.learningCurve(spark).count()) == (3, 3)


def test_train_validation_split_tunes_booster_params(assembled):
    booster = BoostedTreesClassifier(depth=1, maxRounds=1, featureShare=1.0)
    tuner = TrainValidationSplit(
        estimator=booster,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(booster.rate, [0.01, 0.8])
        .build(),
        evaluator=MulticlassClassificationEvaluator(metricName="logLoss"),
        seed=1,
    )
    low_rate_loss, high_rate_loss = tuner.fit(
        assembled.dropna(subset="label")
    ).validationMetrics
    assert (
        high_rate_loss < low_rate_loss and booster.learner().rate == BoostedTrees().rate
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: ExtraTreesClassifier.like(
            ExtraTrees(n_trees=8, depth=3, feature_share=0.7)
        ),
        lambda: HashedForestClassifier.like(
            RandomForest(n_trees=8, depth=3, feature_share=0.7)
        ),
        lambda: NeuralNetClassifier.like(NET, keyCols=["id"]),
    ],
    ids=["extra trees", "forest", "net"],
)
def test_forest_and_net_classifiers_fit_save_and_load(assembled, tmp_path, make):
    estimator = make().setParams(validationIndicatorCol="held_out")
    estimator.save(str(tmp_path / "estimator"))
    assert (
        type(estimator).load(str(tmp_path / "estimator")).learner()
        == estimator.learner()
    )
    estimator.fit(assembled).save(str(tmp_path / "model"))
    model = ClassifierModel.load(str(tmp_path / "model"))
    assert compute_log_loss(
        extract_probabilities(model.transform(assembled)), FOLD == 0
    ) < 0.75 * np.log(3)
    with pytest.raises(Exception, match="must have size 3"):
        model.transform(
            assembled.withColumn("features", array_to_vector(F.lit([1.0] * 4)))
        ).collect()


def test_net_predictions_match_for_sparse_and_dense_vectors(rows):
    sparse_df = one_hot_matrix(rows, FEATURES).rows.withColumn(
        "features", to_mllib_vector(F.col("features"))
    )
    model = NeuralNetClassifier.like(NET, keyCols=["id"], maxEpochs=1, nBags=1).fit(
        sparse_df
    )
    dense_df = sparse_df.withColumn(
        "features", array_to_vector(vector_to_array("features"))
    )
    np.testing.assert_array_equal(
        extract_probabilities(model.transform(sparse_df)),
        extract_probabilities(model.transform(dense_df)),
    )


def test_handle_invalid_rejects_keeps_or_skips_unseen_values(spark):
    train_df = create_small_df(
        spark, [(0, 10), (1, 9), (2, 10)], "place int, value int"
    )
    test_df = create_small_df(spark, [(9,), (10,), (11,), (None,)], "value int")
    indexer = VocabularyIndexer(inputCols=["value"], outputCols=["code"])
    model = indexer.fit(train_df)
    assert dict(model.transform(test_df, {model.handleInvalid: "keep"}).collect()) == {
        9: 0,
        10: 1,
        11: 2,
        None: -1,
    }
    with pytest.raises(Exception, match="Unseen value in column value: 11"):
        model.transform(test_df).collect()
    first_seen_model = indexer.setParams(orderCol="place", handleInvalid="skip").fit(
        train_df
    )
    assert dict(first_seen_model.transform(test_df).collect()) == {
        10: 0,
        9: 1,
        None: -1,
    }


def test_invalid_params_and_labels_are_rejected(assembled):
    with pytest.raises(TypeError, match="has no param maxDepth"):
        BoostedTreesClassifier(maxDepth=3)
    with pytest.raises(TypeError, match="Choose from"):
        VocabularyIndexer(handleInvalid="ignore")
    with pytest.raises(ValueError, match="whole numbers"):
        BoostedTreesClassifier().fit(assembled.withColumn("label", F.lit(0.5)))
    with pytest.raises(ValueError, match="needs keyCols"):
        NeuralNetClassifier().fit(assembled)
