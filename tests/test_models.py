from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from chicane.models.classifiers import CLASSIFIERS, FOREST, LEAFWISE_BOOSTING, LOGISTIC
from chicane.models.leafwise import LeafwiseModel
from chicane.models.preparation import SCALED_VECTOR
from chicane.models.winner_model import load_models, save_models
from chicane.operators.grouping import MAX_GROUP_ROWS_SETTING
from chicane.operators.splits import ClassBalance
from chicane.plans import studies
from chicane.plans.training import TrainingData, score_labelled
from chicane.queries import models
from chicane.queries.preparation import materialize_features
from chicane.settings import Settings
from chicane.sources.output_table import OutputTable
from tests.championship import SMALL_ENSEMBLE_SETTINGS, SERIES_WITHOUT_WINNERS
from tests.support import assert_same_table, create_df, roc_auc, values

SMALL_FOREST_SETTINGS = Settings(
    models=[FOREST], params={FOREST: {"numTrees": 3, "maxDepth": 4}}
)


@pytest.fixture(scope="module")
def features(spark, championship):
    return materialize_features(spark, championship)


@pytest.fixture(scope="module")
def data(features):
    return TrainingData.of(features, Settings())


@pytest.mark.parametrize(
    "query",
    [
        models.train_logistic,
        models.train_forest,
        models.train_boost_sampled,
        models.train_boost_long,
        models.train_boost_leafy,
    ],
    ids=lambda query: query.__name__,
)
def test_each_model_predicts_winners_of_held_out_events(
    spark, championship, data, query
):
    scored = query(spark, championship, SMALL_ENSEMBLE_SETTINGS).collect()
    assert sorted(row.result_id for row in scored) == values(data.rows, "result_id")
    assert all(0 <= row.y_proba <= 1 for row in scored)
    assert (
        roc_auc(
            (row.y_true, row.y_proba) for row in scored if row.split_name != "train"
        )
        > 0.75
    )


def test_logistic_model_minimises_weighted_regularised_loss(data):
    [model] = data.fit(
        Settings(models=[LOGISTIC], params={LOGISTIC: {"C": 0.5, "tol": 1e-12}})
    )
    rows = model.preparation.with_vectors(data.part("train")).collect()
    matrix = np.array([row[SCALED_VECTOR].toArray() for row in rows])
    labels = np.array([row.is_winner for row in rows])
    coefficients = model.classifier.coefficients.toArray()

    probabilities = 1 / (
        1 + np.exp(-matrix @ coefficients - model.classifier.intercept)
    )
    residuals = np.where(labels, (1 - labels).sum() / labels.sum(), 1) * (
        probabilities - labels
    )
    assert np.abs(0.5 * residuals @ matrix + coefficients).max() < 1e-3
    assert abs(residuals.sum()) < 1e-3


def test_held_out_rows_do_not_leak_into_training(data):
    is_held_out = F.col("split_name") != "train"
    overrides = {
        "is_winner": 1 - F.col("is_winner"),
        "grid_pos": F.lit(99.0),
        "team": F.lit("other"),
    }
    perturbed_columns = {
        name: F.when(is_held_out, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    perturbed_data = replace(
        data, rows=data.rows.withColumns(perturbed_columns).repartition(5)
    )
    settings = SMALL_FOREST_SETTINGS.only(LOGISTIC, FOREST)
    assert_same_table(
        score_labelled(data.rows, perturbed_data.fit(settings)),
        score_labelled(data.rows, data.fit(settings)),
    )


def test_reloaded_models_reproduce_original_scores(spark, championship, data):
    scored = models.rescore_history(
        spark, championship, SMALL_ENSEMBLE_SETTINGS
    ).collect()
    assert len(scored) == 2 * data.rows.count()
    assert max(abs(row.y_proba - row.y_proba_before) for row in scored) < 1e-9


def test_loading_skips_other_folders_and_fails_without_a_model(data, folder, tmp_path):
    save_models(data.fit(SMALL_FOREST_SETTINGS), folder)
    (tmp_path / "boost_long" / "table_version=1").mkdir(parents=True)
    assert [(model.name, model.n_trees) for model in load_models(folder)] == [
        (FOREST, 3)
    ]
    with pytest.raises(FileNotFoundError, match="No model"):
        load_models(folder, only=[LOGISTIC])


def test_training_requires_both_classes(data):
    with pytest.raises(ValueError, match="both classes"):
        replace(data, rows=data.rows.where("is_winner = 0")).fit(SMALL_FOREST_SETTINGS)


def test_untrainable_series_does_not_fail_other_series(spark, championship, data):
    scored = models.train_series_models(spark, championship).collect()
    assert sorted(row.result_id for row in scored) == values(
        data.part("val", "test"), "result_id"
    )
    assert {row.series_id for row in scored if not row.has_model} == {
        SERIES_WITHOUT_WINNERS
    }
    assert all((row.y_proba is not None) == row.has_model for row in scored)
    assert roc_auc((row.y_true, row.y_proba) for row in scored if row.has_model) > 0.75


def test_series_models_match_for_task_local_and_distributed_training(
    features, data, folder, configure
):
    def train_and_score():
        scored = studies.train_series_models(features, folder.path, Settings())
        assert set(values(OutputTable(folder / "terms").read(), "series_id")) == {1, 2}
        return dict(values(scored.where("has_model"), "result_id", "y_proba"))

    task_local_scores = train_and_score()
    configure(MAX_GROUP_ROWS_SETTING, 50)
    assert train_and_score() == pytest.approx(task_local_scores, abs=1e-6)

    series_data = replace(data, rows=data.rows.where("series_id = 1"))
    reference_models = series_data.fit(
        Settings(models=[LOGISTIC], params={LOGISTIC: {"tol": 1e-12}})
    )
    for row in score_labelled(
        series_data.part("val", "test"), reference_models
    ).collect():
        assert task_local_scores[row.result_id] == pytest.approx(row.y_proba, abs=1e-4)


def test_series_models_reject_unsupported_parameters(features, folder):
    with pytest.raises(ValueError, match="regParam"):
        studies.train_series_models(
            features, folder.path, Settings(params={LOGISTIC: {"regParam": 1}})
        )


def test_tree_models_are_independent_of_parallelism_and_each_other(
    data, monkeypatch, configure
):
    names = [FOREST, LEAFWISE_BOOSTING, "boost_sampled"]
    for name, min_rows in zip(names, (100, 300, 200)):
        monkeypatch.setitem(
            CLASSIFIERS, name, replace(CLASSIFIERS[name], min_partition_rows=min_rows)
        )
    settings = Settings(
        params={name: {CLASSIFIERS[name].size_param: 2} for name in names}
    )
    fitted_together = data.fit(settings.only(*names))
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    configure("spark.sql.shuffle.partitions", 3)
    fitted_separately = [
        *data.fit(settings.only(FOREST)),
        *data.fit(settings.only(*names[1:])),
    ]

    scored = score_labelled(data.rows, fitted_together)
    assert_same_table(score_labelled(data.rows, fitted_separately), scored)
    assert [model.n_trees for model in fitted_together] == [2, 2, 2]
    by_model = scored.toPandas().pivot(
        index="result_id", columns="model_name", values="y_proba"
    )
    assert by_model[LEAFWISE_BOOSTING].corr(by_model["boost_sampled"]) < 0.99


def test_leafwise_tree_splits_highest_gain_leaves_first(spark):
    labels = [0] * 16 + [1] * 8 + [0] * 4 + [1] * 2 + [0]
    rows = [(x, float(x), label, 1.0) for x, label in enumerate(labels)]
    df = create_df(
        spark, "row_id int, x double, label int, weight double", rows
    ).coalesce(1)
    vectors = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    params = {
        "subsamplingRate": 1,
        "minInstancesPerNode": 1,
        "maxIter": 1,
        "seed": 1,
        "stepSize": 1,
    }

    model = LeafwiseModel.fit(
        vectors, {**CLASSIFIERS[LEAFWISE_BOOSTING].defaults, **params, "maxLeaves": 4}
    )

    assert [node.threshold for node in model.trees[0] if node.left] == [
        15.5,
        23.5,
        27.5,
    ]
    margins = [-2] * 16 + [2] * 8 + [-2] * 4 + [2 / 3] * 3
    scored = values(vectors.withColumn("p", model.probability("features")), "x", "p")
    assert [p for _, p in scored] == pytest.approx(1 / (1 + np.exp(-np.array(margins))))
    assert model.max_leaves == 4


def test_memory_check_rejects_oversized_trees_with_tuning_hint():
    forest = CLASSIFIERS[FOREST]
    class_balance = ClassBalance(10**6, 10**7)
    with pytest.raises(ValueError, match="maxDepth"):
        forest.require_room(forest.defaults, class_balance, 100, 2**33)
    forest.require_room({**forest.defaults, "maxDepth": 10}, class_balance, 100, 2**33)
    with pytest.raises(ValueError, match="max_categories"):
        CLASSIFIERS[LEAFWISE_BOOSTING].require_room({}, class_balance, 100_000, 2**33)


def test_preparation_supports_category_limit_and_approximate_medians(data):
    [exact] = data.fit(SMALL_FOREST_SETTINGS)
    [bounded] = data.fit(
        replace(SMALL_FOREST_SETTINGS, max_categories=2, approximate_medians=True)
    )
    assert {rule.n_categories for rule in bounded.preparation.categorical} == {2}
    fill_categories = [
        [r.fill_category for r in m.preparation.categorical] for m in (exact, bounded)
    ]
    assert fill_categories[0] == fill_categories[1]
    lap_times = values(
        data.part("train").where("q_best_lap_s IS NOT NULL"), "q_best_lap_s"
    )
    [median] = [
        r.fill_value for r in bounded.preparation.numeric if r.feature == "q_best_lap_s"
    ]
    assert abs(lap_times.index(median) - len(lap_times) / 2) <= 3


def test_backtest_trains_only_on_prior_seasons(spark, features, folder):
    def run_backtest(df, name):
        report = studies.backtest_seasons(df, (folder / name).path, Settings())
        return (
            report.orderBy("season").collect(),
            OutputTable(folder / name / "scores").read(),
        )

    (first, second, third), scores = run_backtest(features, "all")
    assert (first.has_model, first.n_train, first.roc_auc, first.race_top1) == (
        False,
        0,
        None,
        None,
    )
    assert third.n_train == first.n_rows + second.n_rows
    assert third.roc_auc == pytest.approx(
        roc_auc(values(scores.where("season = 2024"), "y_true", "y_proba"))
    )
    assert min(second.roc_auc, third.roc_auc) > 0.75
    assert_same_table(
        run_backtest(features.where("season < 2024"), "early")[1],
        scores.where("season = 2022"),
    )


def test_both_leakage_guards_are_evaluated_on_same_rows(spark, championship, data):
    basic, pre_race = (
        models.compare_leakage_guards(spark, championship).orderBy("guard").collect()
    )
    assert (basic.n_features, pre_race.n_features) == (96, 46)
    assert basic.n_rows == pre_race.n_rows == data.part("test").count()
    assert min(basic.roc_auc, pre_race.roc_auc) > 0.75
