import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD, StorageLevel

from chicane.models import classifiers, sparse_trees, winner_model
from chicane.models.classifiers import CLASSIFIERS, FOREST, LEAFWISE_BOOSTING
from chicane.models.preparation import COMPACT_VECTOR, Preparation
from chicane.models.tree_ensemble import TreeEnsemble
from chicane.models.winner_model import fit_models, load_models, save_models, score
from chicane.operators.labels import FeatureRoles
from chicane.operators.splits import ClassBalance
from chicane.plans import inference
from chicane.plans.evaluation import evaluate_models
from chicane.plans.inference import predict_entries, predict_sheet_files
from chicane.plans.training import train_models
from chicane.queries.models import timing_to_picks
from chicane.queries.preparation import normalize_entry_sheets, materialize_features
from chicane.runtime import materialize, get_checkpoint_folder
from chicane.settings import TREE_MODELS, Settings
from chicane.sources.folders import Folder
from chicane.sources.tables import RAW_FILES
from tests.support import create_df, create_input_df, roc_auc, values

FAST_TRAINING_SETTINGS = Settings(
    params={
        name: {CLASSIFIERS[name].size_param: 2, "maxDepth": 2} for name in TREE_MODELS
    }
    | {FOREST: {"numTrees": 20, "maxDepth": 4}}
)


@pytest.fixture(scope="module")
def starters(spark):
    """Synthetic starters whose win probability depends on grid position and favors two teams."""
    rng = np.random.default_rng(7)
    grid, pace, team = rng.integers(12, size=(3, 900))
    won = rng.random(900) < 0.6 / (1 + grid) + 0.4 * np.isin(team, (3, 8))
    rows = zip(
        range(900), map(int, won), map(float, grid), map(float, pace), map(str, team)
    )
    schema = "result_id bigint, is_winner int, grid double, pace double, team string"
    return materialize(create_df(spark, schema, rows))


@pytest.fixture(scope="module")
def preparation(starters):
    return Preparation.fit(starters, FeatureRoles(["grid", "pace"], ["team"]))


@pytest.fixture
def fit(starters, preparation, monkeypatch):
    """Return a function that fits a model, by default forcing a sparse fit on five partitions."""

    def fit_model(name, params, dense=False):
        with monkeypatch.context() as patch:
            if not dense:
                patch.setattr(classifiers, "MAX_PARTITION_ROWS", 200)
                patch.setattr(classifiers, "MAX_DENSE_CELLS", 0)
                patch.setattr(classifiers, "MAX_TREE_PARTITION_BYTES", 0)
            balance = ClassBalance.of(starters)
            [model] = fit_models(starters, preparation, {name: params}, 42, balance)
        assert isinstance(model.classifier, TreeEnsemble) != dense
        return model

    return fit_model


def predict_probabilities(df, model):
    return [
        p for _, p in values(score(df, [model], ["result_id"]), "result_id", "y_proba")
    ]


def compute_auc(df, model):
    return roc_auc(values(score(df, [model], ["is_winner"]), "is_winner", "y_proba"))


def test_sparse_forest_matches_spark_without_sampling(starters, fit):
    params = {
        "numTrees": 2,
        "maxDepth": 3,
        "bootstrap": False,
        "featureSubsetStrategy": "all",
    }
    expected = predict_probabilities(starters, fit(FOREST, params, dense=True))
    assert predict_probabilities(starters, fit(FOREST, params)) == pytest.approx(
        expected, abs=1e-9
    )


def test_reloaded_sparse_forest_matches_original_on_null_and_unseen_values(
    starters, fit, folder
):
    model = fit(FOREST, {"numTrees": 3, "maxDepth": 4})
    save_models([model], folder)
    [loaded] = load_models(folder)
    edge_cases = starters.replace("3", "unseen", "team").replace(1.0, None, "grid")
    assert loaded.n_trees == 3
    assert predict_probabilities(edge_cases, loaded) == predict_probabilities(
        edge_cases, model
    )


def test_pipeline_produces_picks_when_forest_exceeds_dense_limit(
    spark, championship, monkeypatch
):
    monkeypatch.setattr(classifiers, "MAX_DENSE_NODES", 0)
    monkeypatch.setattr(classifiers, "BYTES_PER_NODE", 2**40)
    picks = timing_to_picks(
        spark, championship, replace(FAST_TRAINING_SETTINGS, top_k=1)
    )
    events = values(
        normalize_entry_sheets(spark, championship), "series_id", "event_code"
    )
    assert values(picks, "series_id", "event_code") == sorted(set(events))


def test_sampled_sparse_boosting_learns_and_is_deterministic(starters, fit):
    first, second = (
        fit("boost_sampled", {"maxIter": 2, "maxDepth": 3}) for _ in range(2)
    )
    assert predict_probabilities(starters, first) == predict_probabilities(
        starters, second
    )
    assert compute_auc(starters, first) > 0.75


def test_sparse_forest_grows_until_no_split_has_positive_gain(starters, fit):
    model = fit(
        FOREST, {"numTrees": 1, "bootstrap": False, "featureSubsetStrategy": "all"}
    )
    scored = score(starters, [model], starters.columns).toPandas()
    in_pure_group = (
        scored.groupby(["grid", "pace", "team"]).is_winner.transform("nunique") == 1
    )
    misclassified = scored[
        in_pure_group & ((scored.y_proba > 0.5) != (scored.is_winner == 1))
    ]
    # These rows fall in two nodes where every split leaves both children with 50% winners.
    assert sorted(misclassified.result_id) == [74, 282, 402, 517, 663, 875]


@pytest.fixture(scope="module")
def sparse_run(spark, championship, tmp_path_factory):
    """Return the directory and leaderboard of a training run forced to use sparse fitting."""
    run_dir = str(tmp_path_factory.mktemp("sparse_run"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(classifiers, "MAX_DENSE_CELLS", 0)
        patch.setattr(classifiers, "MAX_TREE_PARTITION_BYTES", 0)
        return run_dir, train_models(
            materialize_features(spark, championship), run_dir, FAST_TRAINING_SETTINGS
        )


def test_saved_sparse_models_exceed_minimum_holdout_auc(spark, sparse_run):
    auc_scores = values(evaluate_models(spark, sparse_run[0]), "roc_auc")
    assert len(auc_scores) == 5 and min(auc_scores) > 0.7


def test_sparse_models_score_every_sheet_entry(spark, championship, sparse_run):
    entries = normalize_entry_sheets(spark, championship)
    report = predict_entries(entries, sparse_run[0], FAST_TRAINING_SETTINGS).collect()
    assert sorted(row.entry_id for row in report) == values(entries, "entry_id")
    assert all(0 <= row[f"proba_{name}"] <= 1 for row in report for name in TREE_MODELS)


def test_sparse_models_score_sheet_files(spark, sparse_run, tmp_path):
    sheet = {"file_path": "data/inference/2025_1.csv", "file_text": "POS\n8\n1\nPL"}
    files = create_input_df(spark, RAW_FILES, [sheet])
    report = predict_sheet_files(
        files, sparse_run[0], str(tmp_path), FAST_TRAINING_SETTINGS
    ).collect()
    assert sorted(row.record_no for row in report) == [1, 2, 3]
    assert all(0 <= row[f"proba_{name}"] <= 1 for row in report for name in TREE_MODELS)


def test_training_job_calibrates_all_sparse_models(sparse_run):
    calibrated = dict(values(sparse_run[1], "model_name", "calibrated"))
    assert calibrated == {name: name in TREE_MODELS for name in CLASSIFIERS}


def test_sparse_leafwise_boosting_matches_dense(starters, fit):
    params = {"maxIter": 2, "maxLeaves": 7, "subsamplingRate": 1, "featureShare": 1}
    model = fit(LEAFWISE_BOOSTING, params)
    expected = predict_probabilities(
        starters, fit(LEAFWISE_BOOSTING, params, dense=True)
    )
    assert predict_probabilities(starters, model) == pytest.approx(expected, abs=1e-9)
    assert model.classifier.max_leaves == 7


def test_sparse_boosting_matches_spark_after_checkpoint(starters, fit):
    params = {"maxIter": 11, "maxDepth": 2}
    expected = predict_probabilities(starters, fit("boost_long", params, dense=True))
    assert predict_probabilities(starters, fit("boost_long", params)) == pytest.approx(
        expected, abs=1e-9
    )


def test_forest_is_rejected_only_if_actual_size_exceeds_heap(fit, monkeypatch):
    def fit_with_heap_limit(n_bytes):
        for module in (winner_model, sparse_trees):
            monkeypatch.setattr(module, "heap_bytes", lambda _: n_bytes, raising=False)
        return fit(FOREST, {"numTrees": 2, "maxDepth": 7})

    n_bytes = sum(tree.nbytes for tree in fit_with_heap_limit(2**30).classifier.trees)
    assert fit_with_heap_limit(n_bytes).n_trees == 2
    with pytest.raises(ValueError, match="spark.driver.memory"):
        fit_with_heap_limit(n_bytes - 1)


def test_boosting_keeps_one_checkpoint_at_a_time_and_cleans_up(
    spark, starters, monkeypatch
):
    get_checkpoint_folder(spark)
    checkpoints = Folder(spark, spark.sparkContext.getCheckpointDir())
    preexisting = set(checkpoints.subfolders())
    counts = []
    original_grow = sparse_trees._grow

    def grow_spy(*args):
        trees = original_grow(*args)
        counts.append(len(set(checkpoints.subfolders()) - preexisting))
        return trees

    monkeypatch.setattr(sparse_trees, "ROUNDS_PER_CHECKPOINT", 1)
    monkeypatch.setattr(sparse_trees, "_grow", grow_spy)
    df = starters.selectExpr(
        "array(grid, pace) AS features", "is_winner AS label", "1 AS weight"
    )
    sparse_trees.fit_boosted(
        df, [], {"seed": 1, "maxIter": 3, "maxDepth": 1, "stepSize": 0.1}
    )
    assert counts == [1, 1, 1]
    assert set(checkpoints.subfolders()) <= preexisting


def test_leafwise_boosting_predictions_are_unchanged_without_caching(
    starters, fit, monkeypatch
):
    params = {"maxIter": 5, "maxLeaves": 3}
    expected = predict_probabilities(starters, fit(LEAFWISE_BOOSTING, params))
    monkeypatch.setattr(sparse_trees, "ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(sparse_trees, "BLOCK_STORAGE", StorageLevel.NONE)
    assert predict_probabilities(starters, fit(LEAFWISE_BOOSTING, params)) == expected


def test_sheet_files_are_read_in_small_batches(spark, sparse_run, folder, monkeypatch):
    sheet = {"file_path": "data/inference/2025_1.csv", "file_text": "POS\n8\n1"}
    files = materialize(create_input_df(spark, RAW_FILES, [sheet]))
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    batch_sizes = []
    original_batch_size = spark.conf.get(conf_key)

    def materialize_spy(df):
        if set(files.inputFiles()) & set(df.inputFiles()):
            batch_sizes.append(int(spark.conf.get(conf_key)))
        return materialize(df)

    monkeypatch.setattr(inference, "materialize", materialize_spy)
    assert (
        predict_sheet_files(
            files, sparse_run[0], folder.path, FAST_TRAINING_SETTINGS
        ).count()
        == 2
    )
    assert batch_sizes == [32]
    assert spark.conf.get(conf_key) == original_batch_size


def test_concurrent_fits_share_binning_and_match_standalone_fits(
    starters, preparation, monkeypatch
):
    overrides = {
        **FAST_TRAINING_SETTINGS.params,
        "boost_long": {"maxIter": 2, "maxDepth": 2, "maxBins": 4},
    }
    balance = ClassBalance.of(starters)
    original_binned = sparse_trees._binned
    binning_calls = []

    def binned_spy(df, n_categories, max_bins):
        blocks, layout = original_binned(df, n_categories, max_bins)
        binning_calls.append((max_bins, blocks))
        return blocks, layout

    with monkeypatch.context() as patch:
        patch.setattr(classifiers, "MAX_DENSE_CELLS", 0)
        patch.setattr(sparse_trees, "_binned", binned_spy)
        models = fit_models(starters, preparation, overrides, 42, balance)
    assert sorted(max_bins for max_bins, _ in binning_calls) == [4, 32]
    assert not any(blocks.cache.is_cached for _, blocks in binning_calls)

    vectors = (
        preparation.with_vectors(starters)
        .repartition(1)
        .sortWithinPartitions("result_id")
    )
    for model in models:
        spec = CLASSIFIERS[model.name]
        train_df = vectors.select(COMPACT_VECTOR, "is_winner", spec.weight(balance))
        train_df = train_df.toDF("features", "label", "weight")
        expected = spec.sparse_fit(train_df, [12], {"seed": 42, **model.params})
        assert np.array_equal(
            np.concatenate(model.classifier.trees), np.concatenate(expected.trees)
        )


def test_boosting_caches_large_partition_in_small_compact_blocks(spark, monkeypatch):
    cached_sizes, original_persist = [], RDD.persist

    def persist_spy(rdd, level):
        cached_sizes.append(
            original_persist(rdd, level)
            .map(lambda item: len(pickle.dumps(item)))
            .collect()
        )
        return rdd

    monkeypatch.setattr(RDD, "persist", persist_spy)
    features = "concat(array(id % 1000), transform(sequence(2, 41), n -> id % n))"
    df = spark.range(20_000, numPartitions=1).selectExpr(
        f"{features} AS features", "int(id % 1000 = 700) AS label", "1D AS weight"
    )
    params = {"seed": 1, "maxIter": 2, "maxDepth": 1, "stepSize": 0.1}
    root = sparse_trees.fit_boosted(df, [1000], params).trees[0][0]
    assert (root["column"], root["threshold"]) == (0, 700)
    assert max(map(max, cached_sizes)) < 512 * 1024
    assert max(map(sum, cached_sizes)) < 20_000 * 80
