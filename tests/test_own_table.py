import random
from dataclasses import replace

import pytest

from chicane.plans.own_table import feature_name, train_custom_table
from chicane.plans.reports import metrics_documents_table
from chicane.plans.run_folder import Holdout, Training
from chicane.queries import models
from chicane.settings import Settings
from chicane.sources.feature_files import read_any_table
from chicane.sources.tables import SESSION_RESULTS
from tests.support import collect_single_row, roc_auc, values

SETTINGS = Settings(
    label_column="came first",
    group_columns=["heat"],
    leakage_guard=["prize", "not there"],
    categorical_hints=["lane no.", "not there either"],
    models=["logistic_regression"],
)


@pytest.fixture
def heats(spark, tmp_path):
    """Return synthetic race heats in which the highest-rated entry always wins."""
    rng = random.Random(3)
    lines = ["heat,lane no.,is_winner,prize,came first"]
    for heat in range(40):
        ratings = [rng.random() for _ in range(4)]
        for lane, rating in enumerate(ratings):
            label = int(rating == max(ratings))
            lines.append(f"h{heat},{lane},{rating},{100 * label},{label}")
    (tmp_path / "heats.csv").write_text("\n".join(lines))
    return read_any_table(spark, str(tmp_path / "heats.csv"))


def test_trains_on_csv_with_custom_label_and_group_columns(spark, heats, folder):
    scored_rows = train_custom_table(heats, folder.path, SETTINGS).collect()
    assert all(row.y_true == row.source_row["came first"] for row in scored_rows)
    assert len({(row.source_row.heat, row.split_name) for row in scored_rows}) == 40
    training = Training.latest(spark, folder.path)
    roles = Holdout.load(training.holdout).roles
    assert roles.categorical == [feature_name("lane no.")]
    assert roles.numeric == [feature_name("is_winner")]
    assert (
        collect_single_row(metrics_documents_table(training.validation_reports).read())[
            "validation"
        ].race_top1
        > 0.6
    )


@pytest.mark.parametrize(
    "wrong", [{"label_column": "nothing"}, {"group_columns": ["nothing"]}]
)
def test_missing_column_error_includes_column_name(heats, folder, wrong):
    with pytest.raises(ValueError, match="nothing"):
        train_custom_table(heats, folder.path, replace(SETTINGS, **wrong))


def test_session_results_are_labelled_from_finish_column(spark, championship, folder):
    results_df = SESSION_RESULTS.read(spark, championship)
    results_df = results_df.withColumn(
        "finish_order", results_df.classified_position.try_cast("double")
    )
    results_df.write.parquet(SESSION_RESULTS.path(folder.path))
    scored_rows = models.train_own_table(spark, folder.path).collect()
    assert sorted(row.result_id for row in scored_rows) == values(
        results_df, "result_id"
    )
    assert {(row.n_categorical, row.n_numeric) for row in scored_rows} == {(4, 1)}
    assert (
        roc_auc(
            (row.y_true, row.y_proba)
            for row in scored_rows
            if row.split_name != "train"
        )
        > 0.75
    )
