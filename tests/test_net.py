"""Tests that sharding, scoring strategy and checkpoint recovery do not change the neural net's results."""

import math
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cohortcast import storage
from cohortcast.learners import (
    NeuralNet,
    array_model,
    net,
    net_layers,
    net_scoring,
    net_shards,
)
from cohortcast.learners.net import _NetTrainer
from cohortcast.learners.net_shards import (
    LINES_SCHEMA,
    ShardResult,
    ShardedDataset,
    WaveSchedule,
)
from cohortcast.learners.net_tables import WeightLayout, deserialise_rows
from cohortcast.learners.net_turns import FitGroup
from cohortcast.operators import skew
from cohortcast.operators.design_matrix import (
    DesignMatrix,
    multi_hot_matrix,
    one_hot_matrix,
)
from cohortcast.operators.skew import hot_keys
from cohortcast.storage import materialize, create_small_df
from tests.comparison import get_physical_plan
from tests.stops import SimulatedCrash, crash_during_next_commit
from tests.toy import FEATURES, FOLD, NET, compute_log_loss, probabilities

# Nine shards in three waves, and four fits in two fit groups.
MULTI_WAVE_NET = replace(NET, steps_per_average=7, max_epochs=2, fits_per_turn=2)
WIDTH = 18


@pytest.fixture(scope="module")
def sparse(examples):
    return replace(
        examples,
        rows=materialize(one_hot_matrix(examples.rows, FEATURES).rows),
        features=["features"],
    )


@pytest.fixture(scope="module")
def model(sparse):
    return replace(MULTI_WAVE_NET, fits_per_turn=4).fit(sparse, [0, 1])


def collect_weights(model):
    return sorted(model.weights().collect())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layout = WeightLayout((5, 4, 3), 9)
    weights = layout.view(rng.normal(0, 0.5, (layout.n_later_lines + 9, 5)))
    vectors = pa.array(
        [
            {"size": 9, "indices": [row % 3, 4 + row % 4], "values": rng.normal(size=2)}
            for row in range(12)
        ]
    )
    [batch] = net_layers.iter_mini_batches(vectors, 12, np.float64)

    def evaluate():
        return net_layers.gradients(
            weights, batch, np.arange(12) % 3, 0.4, np.random.default_rng(1)
        )

    for name, gradient in evaluate()[1].items():
        for grad_index in np.ndindex(gradient.shape):
            weight_index = (
                (batch.columns[grad_index[0]], grad_index[1])
                if name == "kernel1"
                else grad_index
            )
            weights[name][weight_index] += 1e-6
            loss_plus = evaluate()[0]
            weights[name][weight_index] -= 2e-6
            loss_minus = evaluate()[0]
            weights[name][weight_index] += 1e-6
            assert gradient[grad_index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-6
            ), name


def test_wide_row_does_not_pad_other_rows_in_batch():
    rows = [list(range(50_000)), *([row, 60_000 + row] for row in range(799))]
    [batch] = net_layers.iter_mini_batches(
        pa.array([{"indices": row, "values": [1.0] * len(row)} for row in rows]),
        800,
        np.float64,
    )
    assert sum(block.values.size for block in batch.blocks) < 500_000
    np.testing.assert_array_equal(
        batch.times(np.arange(61_000.0)[:, None])[:, 0], list(map(sum, rows))
    )


def test_unlabelled_predictions_average_all_folds_and_bags(sparse, model):
    assert model.held_out == (0, 0, 1, 1)
    per_fit = [
        probabilities(replace(model, fits=[fit], held_out=[9]).predict(sparse.rows))
        for fit in model.fits
    ]
    assert not np.allclose(per_fit[0], per_fit[1])
    actual = probabilities(model.predict(sparse.rows))
    np.testing.assert_allclose(
        actual[FOLD == 1], np.mean(per_fit[2:], axis=0)[FOLD == 1]
    )
    np.testing.assert_allclose(actual[FOLD < 0], np.mean(per_fit, axis=0)[FOLD < 0])
    assert compute_log_loss(actual, FOLD >= 0) < math.log(3)


def test_keep_best_selects_best_or_last_epoch_weights(examples):
    unstable_learner = replace(
        NET, rate=0.5, batch_size=4, max_epochs=20, patience=1, n_bags=1
    )
    for keep_best, epoch_index in ((False, -1), (True, -2)):
        model = replace(unstable_learner, keep_best=keep_best).fit(examples, [0])
        assert model.curve[-2].is_best
        loss = compute_log_loss(probabilities(model.predict(examples.rows)), FOLD == 0)
        assert loss == pytest.approx(model.curve[epoch_index].valid_loss, rel=1e-4)


def test_every_input_column_has_its_own_weights_and_moments(examples):
    width = 100_000
    wide_df = examples.rows.withColumn(
        "features",
        F.expr(
            f"named_struct('size', {width}, 'indices', array(kind * 32768), 'values', array(1D))"
        ),
    )
    learner = replace(NET, hidden_layers=(4, 4), max_epochs=1, n_bags=1)
    [fit] = learner.fit(
        replace(examples, rows=wide_df, features=["features"]), [0]
    ).fits
    input_weights = (
        fit.table.filter("line >= 0").select("line", "state").toArrow().sort_by("line")
    )
    assert input_weights["line"].to_pylist() == list(range(width))
    variances = np.frombuffer(
        b"".join(input_weights["state"].to_pylist()), np.float32
    ).reshape(width, 3, 4)[:, 2]
    assert np.flatnonzero(variances.any(axis=1)).tolist() == [0, 32768, 65536, 98304]


def test_waves_per_epoch_grow_with_row_count():
    schedules = [
        NeuralNet(batch_size=34).waves(n_rows)
        for n_rows in (1, 30_000, 174_000, 100_000_000)
    ]
    assert schedules == [
        WaveSchedule(1, 2),
        WaveSchedule(1, 2),
        WaveSchedule(3, 4),
        WaveSchedule(12, 491),
    ]
    assert NeuralNet(averages_per_epoch=40).waves(1) == WaveSchedule(40, 2)


def test_weights_are_independent_of_memory_limits_and_cluster_size(
    sparse, model, monkeypatch, spark_settings, cores
):
    cores(64)
    monkeypatch.setattr(net_shards, "MAX_RESIDENT_BYTES", 3_000)
    monkeypatch.setattr(net_shards, "MAX_BATCH_BYTES", 1_000)
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        low_memory_model = MULTI_WAVE_NET.fit(
            replace(sparse, rows=sparse.rows.repartition(5)), [0, 1]
        )
    assert collect_weights(low_memory_model) == collect_weights(model)
    assert low_memory_model.curve == model.curve
    assert {(point.n_train, point.n_valid) for point in model.curve} == {(400, 400)}


def test_task_retries_do_not_change_weights(sparse, model, monkeypatch):
    original_visit = ShardedDataset.visit

    def flaky_visit(*args):
        *leading_args, shard_fn = args

        def fail_once(shard_input):
            assert TaskContext.get().attemptNumber() > 0, "the executor was lost"
            return shard_fn(shard_input)

        return original_visit(*leading_args, fail_once)

    monkeypatch.setattr(ShardedDataset, "visit", flaky_visit)
    assert collect_weights(MULTI_WAVE_NET.fit(sparse, [0])) == collect_weights(
        replace(model, fits=model.fits[:2])
    )


@pytest.mark.parametrize("n_shards", [4, 60])
def test_weights_are_shuffled_once_per_task_regardless_of_shard_count(
    spark, cores, n_shards
):
    cores(2)
    layout = WeightLayout((4, 3, 2), 3)
    n_weight_rows = layout.n_later_lines + layout.width
    # Every shard has one row. All use column 0, only the last uses column 1, and none uses column 2.
    indices = f"if(id = {n_shards - 1}, array(0, 1), array(0))"
    inputs = f"named_struct('indices', {indices}, 'values', transform({indices}, i -> 1D)) AS inputs"
    df = spark.range(n_shards).selectExpr(
        inputs, "0 AS class_code", "0 AS fold", "id AS row_hash"
    )
    zeros = [
        (0, index, bytes(layout.line_bytes), None, None)
        for index in range(-layout.n_later_lines, layout.width)
    ]
    shards = ShardedDataset(df, WaveSchedule(1, n_shards), layout)
    weights_df = create_small_df(spark, zeros, LINES_SCHEMA)

    results_df = shards.visit(
        weights_df,
        [0],
        0,
        lambda shard_input: ShardResult(
            None, shard_input.state + shard_input.shard + 1
        ),
    )
    assert len(results_df.collect()) == 2 * (n_weight_rows - 2) + 1
    n_shuffled = re.search(
        r"ShuffleQueryStage.*rowCount=(\d+)", get_physical_plan(results_df, "formatted")
    )[1]
    assert int(n_shuffled) == 2 * n_weight_rows + n_shards

    averaged = sorted(
        shards.average(weights_df, [0], results_df).select("line", "state").collect()
    )
    mean = (n_shards + 1) / 2
    assert [np.frombuffer(state, np.float32)[0] for _, state in averaged] == [mean] * (
        n_weight_rows - 2
    ) + [n_shards, 0]


@pytest.mark.parametrize("max_tile_bytes", [128 << 20, 2_000])
def test_table_scoring_is_lazy_and_matches_broadcast(
    sparse, model, monkeypatch, spark_settings, max_tile_bytes
):
    broadcast_scored_df = model.predict(sparse.rows)
    assert "Exchange" not in get_physical_plan(broadcast_scored_df)
    monkeypatch.setattr(array_model, "MAX_BROADCAST_BYTES", 1)
    monkeypatch.setattr(net_scoring, "MAX_TILE_BYTES", max_tile_bytes)
    count_jobs = (
        sparse.rows.sparkSession.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    )
    n_jobs = count_jobs()
    table_scored_df = model.predict(sparse.rows)
    assert (
        count_jobs() == n_jobs
        and table_scored_df.columns == broadcast_scored_df.columns
    )
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}):
        actual = probabilities(table_scored_df)
    np.testing.assert_array_equal(actual, probabilities(broadcast_scored_df))


@pytest.mark.parametrize("max_broadcast_bytes", [128 << 20, 1])
def test_empty_vectors_unknown_columns_and_empty_tables_are_scored(
    spark, model, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(array_model, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    vectors = enumerate(
        {"size": 99, "indices": indices, "values": [1.0] * len(indices)}
        for indices in ([], [98], [0])
    )
    df = create_small_df(
        spark,
        vectors,
        "id int, features struct<size: int, indices: array<int>, values: array<double>>",
    )
    empty, unknown, known = probabilities(model.predict(df)).tolist()
    assert empty == unknown != known
    assert model.predict(materialize(df.limit(0))).collect() == []


def test_blocked_scoring_matches_unblocked_for_device_with_a_million_apps(
    spark, sparse
):
    n_apps = 1_000_000
    entries_df = spark.range(n_apps).selectExpr("899L AS id", "int(id) AS position")
    entries_df = materialize(
        entries_df.union(
            spark.range(890).selectExpr("id", "int(id % 7 * 100000) AS position")
        )
    )
    app_matrix = multi_hot_matrix(
        sparse.rows.select("id"), entries_df, "id", n_apps, hot_keys(entries_df, "id")
    )
    matrix = app_matrix.after(DesignMatrix(sparse.rows, WIDTH), ["id"])
    assert matrix.head.rows.selectExpr("max(size(features.indices))").first() == (4,)
    assert matrix.blocks.selectExpr(
        "count(*)", "max(size(features.indices))"
    ).first() == (20, 50_000)

    unblocked = replace(sparse, rows=materialize(matrix.whole().rows))
    model = replace(NET, hidden_layers=(4, 4), max_epochs=1, n_bags=1).fit(
        unblocked, [0]
    )
    scored_df = model.predict_blocked(matrix.head.rows, matrix.blocks, "id").select(
        "id", "probability"
    )
    actual = np.array([row.probability for row in sorted(scored_df.collect())])
    np.testing.assert_array_equal(actual, probabilities(model.predict(unblocked.rows)))
    assert not np.allclose(
        actual[899], probabilities(model.predict(matrix.head.rows))[899]
    )


@pytest.mark.parametrize("keep_best", [False, True])
def test_resume_after_crash_matches_uninterrupted_training(
    examples, tmp_path, monkeypatch, keep_best
):
    learner = replace(
        NET,
        rate=0.3,
        max_epochs=4,
        patience=1,
        keep_best=keep_best,
        n_bags=3,
        fits_per_turn=3,
    )
    uninterrupted = replace(learner, fits_per_turn=6).fit(examples, [0, 1])
    assert len({len(fit.curve) for fit in uninterrupted.summaries()}) > 1
    original_advance = FitGroup.advance
    trained_epochs = []

    def advance_with_crash(group, table):
        trained_epochs.append((min(group.fits), group.n_epochs))
        if trained_epochs[-1] == (3, 2) and trained_epochs.count((3, 2)) == 1:
            crash_during_next_commit(monkeypatch)
        original_advance(group, table)

    monkeypatch.setattr(FitGroup, "advance", advance_with_crash)
    with pytest.raises(SimulatedCrash):
        learner.fit_resumably(examples, [0, 1], str(tmp_path))
    first_run_paths = set(tmp_path.glob("*/weights-*"))
    resumed = learner.fit_resumably(examples, [0, 1], str(tmp_path))

    assert (collect_weights(resumed), resumed.curve) == (
        collect_weights(uninterrupted),
        uninterrupted.curve,
    )
    assert len(trained_epochs) == len(set(trained_epochs)) + 1
    assert len(list(tmp_path.glob("fits-from-0/weights-*"))) == 1 and all(
        path.exists() for path in first_run_paths
    )


def test_checkpoint_survives_scratch_cleanup_and_rejects_mismatched_run(
    examples, tmp_path
):
    learner = replace(NET, n_bags=1, max_epochs=2)
    checkpoint_dir = str(tmp_path)
    with storage.short_lived_scratch():
        paused = learner.fit_resumably(examples, [0], checkpoint_dir, stop_after=1)
    assert len(paused.curve) == 1 and not learner.has_ended(paused)
    relabelled = replace(
        examples,
        rows=examples.rows.withColumn(
            "target", F.expr("if(id = 5, 'never seen', target)")
        ),
    )
    for other_learner, other_examples in (
        (replace(learner, rate=0.1), examples),
        (learner, relabelled),
    ):
        with pytest.raises(ValueError, match="other settings or sources"):
            other_learner.fit_resumably(other_examples, [0], checkpoint_dir)
    resumed = learner.fit_resumably(examples, [0], checkpoint_dir)
    assert (
        learner.has_ended(resumed)
        and resumed.curve[0].valid_loss == paused.curve[0].valid_loss
    )


def first_wave_plan(spark, width):
    layout = WeightLayout((4, 3, 2), width)
    schedule = WaveSchedule(1, 2)
    inputs = f"named_struct('indices', array(int(id % {width})), 'values', array(1D)) AS inputs"
    df = spark.range(200).selectExpr(
        inputs, "0 AS class_code", "0 AS fold", "id AS row_hash"
    )
    weights_df = _NetTrainer(NET, layout, schedule, [(1, 0)])._initial_lines(spark, [0])
    return get_physical_plan(
        ShardedDataset(df, schedule, layout).visit(
            weights_df, [0], 0, lambda shard_input: ShardResult(None, None)
        ),
        "formatted",
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000_000])
def test_initial_weights_of_wide_net_are_not_broadcast(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(net_shards, "MAX_RESIDENT_BYTES", 3_000)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    broadcasts = re.findall(
        r"\) BroadcastExchange\nInput.*", first_wave_plan(spark, 100)
    )
    assert len(broadcasts) == bool(max_broadcast_rows) and "state#" not in "".join(
        broadcasts
    )


def test_initial_weights_of_narrow_net_are_not_broadcast(spark):
    [broadcast] = re.findall(
        r"\) BroadcastExchange\nInput.*", first_wave_plan(spark, 100)
    )
    assert "state#" not in broadcast


def test_duplicate_inputs_in_shard_share_one_forward_pass(monkeypatch):
    categories = np.arange(90) % 3
    layout = WeightLayout((4, 3, 2), 3)
    vectors = pa.array(
        [{"indices": [category], "values": [1.0]} for category in categories.tolist()]
    )
    columns = {
        "shard": categories * 0,
        "row_hash": np.arange(90),
        "input_hash": categories,
        "class_code": categories % 2,
    }
    packed = net_shards._pack_shard(
        pa.table(columns | {"fold": np.arange(90) % 2, "inputs": vectors})
    )
    state = np.random.default_rng(0).random((1, layout.n_later_lines + 3, 4))
    forward = net_layers.probabilities
    input_sizes = []
    monkeypatch.setattr(
        net_layers,
        "probabilities",
        lambda *args: input_sizes.append(len(args[1])) or forward(*args),
    )

    shard_input = net_shards.ShardInput(
        0, 0, deserialise_rows(packed["rows"][0]), state
    )
    n_rows, losses, _ = _NetTrainer(NET, layout, WaveSchedule(1, 2), [(1, 0)])._score(
        shard_input
    )
    expected = -np.log(
        forward(layout.view(state[0]), vectors, 800)[np.arange(90), categories % 2]
    )
    assert input_sizes == [3] and n_rows.tolist() == [45, 45]
    np.testing.assert_allclose(losses, [expected[::2].sum(), expected[1::2].sum()])


def test_weights_of_many_fits_are_collected_in_bounded_chunks(
    sparse, model, monkeypatch
):
    expected = probabilities(model.predict(sparse.rows))
    fit_bytes = model.fits[0].layout.fit_bytes
    monkeypatch.setattr(net, "MAX_COLLECTED_BYTES", 3 * fit_bytes)
    original_to_arrow = type(sparse.rows).toArrow
    chunk_sizes = []

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        chunk_sizes.append(sum(map(len, table["state"].to_pylist())))
        return table

    with monkeypatch.context() as patch:
        patch.setattr(type(sparse.rows), "toArrow", to_arrow_spy)
        scored_df = replace(model).predict(sparse.rows)
    assert chunk_sizes == [
        3 * fit_bytes,
        fit_bytes,
    ] and "Exchange" not in get_physical_plan(scored_df)
    np.testing.assert_array_equal(probabilities(scored_df), expected)
