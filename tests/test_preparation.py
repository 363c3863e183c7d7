import hashlib
import math
from collections import Counter

import pytest

from chicane.models.preparation import PLAIN_VECTOR, SCALED_VECTOR, Preparation
from chicane.operators import feature_statistics, splits
from chicane.operators.entry_sheets import align_to_training, normalize_entry_sheets
from chicane.operators.labels import FeatureRoles, build_training_frame
from chicane.plans.run_folder import Holdout
from chicane.plans.training import TrainingData
from chicane.queries.preparation import approx_grouped_split, grouped_split
from chicane.settings import Settings
from chicane.sources.tables import ENTRY_SHEETS
from tests.support import (
    assert_row_contains,
    assert_same_table,
    create_df,
    create_input_df,
    collect_single_row,
    values,
)

SCHEMA = "id int, pace double, wet boolean, same double, blank double, team string, tyre string"
ROLES = FeatureRoles(["pace", "wet", "same", "blank"], ["team", "tyre"])
TRAIN_ROWS = [
    (1, 1, True, 0.1, None, "b", "SOFT"),
    (2, 2, False, 0.1, None, "a", None),
    (3, 3, False, None, None, "b", "SOFT"),
    (4, 10, False, 0.1, None, "a", None),
    (5, None, None, 0.1, None, None, None),
    (6, None, False, 0.1, None, "B", None),
]


def create_events_df(spark, n_events):
    return spark.range(2 * n_events).selectExpr(
        "id div 2 AS series_id", "'2024_1' AS event_code"
    )


@pytest.mark.parametrize("n_events", [0, 1, 2, 20, 9_001])
def test_exact_split_assigns_events_in_hash_order(spark, n_events):
    events_df = create_events_df(spark, n_events)
    split_df = (
        splits.compute_exact_split(events_df, 0.15, 0.15, seed=42)
        .assign(events_df)
        .distinct()
    )
    digests = [
        hashlib.md5(f"42:{n}:2024_1".encode()).hexdigest() for n in range(n_events)
    ]
    hash_order = sorted(range(n_events), key=lambda n: digests[n])
    n_test = math.ceil(3 * n_events / 20)
    n_val = math.ceil(3 * (n_events - n_test) / 17)
    split_names = (
        ["test"] * n_test + ["val"] * n_val + ["train"] * (n_events - n_test - n_val)
    )
    assert values(split_df, "series_id", "split_name") == sorted(
        zip(hash_order, split_names)
    )


def test_stable_split_approximates_requested_fractions(spark):
    split_df = (
        splits.stable_split(0.1, 0.2, seed=42)
        .assign(create_events_df(spark, 10_000))
        .distinct()
    )
    split_sizes = Counter(values(split_df, "split_name"))
    assert split_sizes == pytest.approx(
        {"test": 1_000, "val": 2_000, "train": 7_000}, abs=150
    )


def test_stable_and_exact_splits_cover_same_events(spark, championship):
    common_columns = ["series_id", "event_code", "n_rows"]
    stable_df, exact_df = (
        split(spark, championship) for split in (approx_grouped_split, grouped_split)
    )
    assert_same_table(stable_df.select(common_columns), exact_df.select(common_columns))
    for series, event, split_name in values(
        stable_df, "series_id", "event_code", "split_name"
    ):
        hash_fraction = (
            int(hashlib.md5(f"42:{series}:{event}".encode()).hexdigest(), 16) / 16**32
        )
        assert split_name == (
            "test"
            if hash_fraction < 0.15
            else "val" if hash_fraction < 0.3 else "train"
        )


def test_class_weights_balance_the_classes(spark):
    weights_df = splits.compute_class_weights(
        create_df(spark, "is_winner int", [(1,), (0,), (0,), (0,), (0,)])
    )
    assert values(weights_df, *weights_df.columns) == [(0, 4, 1, 0.625), (1, 1, 4, 2.5)]
    with pytest.raises(ValueError, match="both classes"):
        splits.compute_class_weights(create_df(spark, "is_winner int", [(0,)]))


def test_labels_are_derived_before_leakage_columns_are_dropped(spark):
    schema = (
        "result_id int, series_id int, event_code string, finish_pos double, car int"
    )
    features_df = create_df(
        spark, schema, [(n, 1, "e", pos, 7) for n, pos in enumerate([1, 2, None])]
    )
    labelled_df = build_training_frame(features_df, ["finish_pos", "not there"])
    assert values(labelled_df, "result_id", "is_winner") == [(0, 1), (1, 0), (2, 0)]
    assert FeatureRoles.of(labelled_df) == FeatureRoles(["car"], [])
    assert FeatureRoles.of(labelled_df, categorical_hints=["car"]) == FeatureRoles(
        [], ["car"]
    )
    for required_column in ("finish_pos", "event_code"):
        with pytest.raises(ValueError, match=required_column):
            build_training_frame(features_df.drop(required_column), [])


def test_numeric_statistics_are_computed_after_imputation(spark, either_path):
    stats_df = feature_statistics.numeric_statistics(
        create_df(spark, SCHEMA, TRAIN_ROWS), ROLES.numeric
    )
    stats = {row.feature: row for row in stats_df.collect()}
    assert_row_contains(
        stats["pace"], n_filled=4, fill_value=2.5, centre=3.5, scale=math.sqrt(53 / 6)
    )
    assert_row_contains(stats["wet"], fill_value=0, centre=1 / 6)
    assert (stats["same"].centre, stats["same"].variance, stats["same"].scale) == (
        0.1,
        0,
        1,
    )
    assert_row_contains(
        stats["blank"], n_filled=0, fill_value=None, centre=None, scale=None
    )


def test_category_statistics(spark, either_path):
    train_df = create_df(spark, SCHEMA, TRAIN_ROWS)
    stats_df = feature_statistics.category_statistics(train_df, ROLES.categorical)
    assert values(
        stats_df, "feature", "slot", "category", "n_train", "is_fill", "share"
    ) == [
        ("team", 0, "B", 1, False, 1 / 6),
        ("team", 1, "a", 2, True, 3 / 6),
        ("team", 2, "b", 2, False, 2 / 6),
        ("tyre", 0, "SOFT", 2, True, 1),
    ]


def test_loaded_preparation_imputes_encodes_and_drops_constant_features(spark, folder):
    Preparation.fit(create_df(spark, SCHEMA, TRAIN_ROWS), ROLES).save(folder)
    preparation = Preparation.load(folder)
    rows = [(1, None, True, 5, 5, None, "WET"), (2, 3.5, None, 5, 5, "unseen", None)]
    input_df = create_df(spark, SCHEMA, rows)
    imputed_row, unseen_row = preparation.with_vectors(input_df).orderBy("id").collect()
    assert list(imputed_row[PLAIN_VECTOR].toArray()) == [0, 1, 0, 2.5, 1]
    assert list(unseen_row[SCALED_VECTOR].toArray()) == pytest.approx(
        [0, 0, 0, 0, -1 / math.sqrt(5)]
    )
    cells = values(preparation.cells(input_df, ["id"]), "id", "encoded_feature")
    assert cells == [(1, "pace"), (1, "team=a"), (1, "wet"), (2, "pace"), (2, "wet")]


@pytest.mark.parametrize(
    "roles", [FeatureRoles(["pace"], []), FeatureRoles([], ["team"])]
)
def test_preparation_supports_numeric_only_or_categorical_only_features(spark, roles):
    train_df = create_df(spark, SCHEMA, TRAIN_ROWS)
    vector = (
        Preparation.fit(train_df, roles).with_vectors(train_df).first()[PLAIN_VECTOR]
    )
    assert vector.size == (1 if roles.numeric else 3)


def test_numeric_column_with_categorical_hint_is_encoded_in_entry_sheets(spark):
    schema = "result_id int, series_id int, event_code string, is_winner int, driver_number bigint"
    features_df = create_df(
        spark, schema, [(1, 1, "2024_1", 1, 7), (2, 1, "2024_1", 0, 8)]
    )
    settings = Settings(categorical_hints=["driver_number"], test_share=0, val_share=0)
    data = TrainingData.of(features_df, settings)
    entries_df = normalize_entry_sheets(
        create_input_df(spark, ENTRY_SHEETS, [{"driver_number": "07"}])
    )
    aligned_df = align_to_training(entries_df, data.roles)
    encoded_df = Preparation.fit(data.part("train"), data.roles).with_vectors(
        aligned_df
    )
    assert list(encoded_df.first()[PLAIN_VECTOR].toArray()) == [1, 0]


def test_holdout_save_load_round_trip(spark, folder):
    holdout_df = create_df(
        spark, SCHEMA, [*TRAIN_ROWS, (7, None, None, None, None, "", " É ")]
    )
    Holdout(holdout_df, ROLES).save(folder)
    assert_same_table(Holdout.load(folder).rows, holdout_df)
    assert Holdout.load(folder).roles == ROLES


def test_entry_sheets_are_aligned_to_training_schema(spark):
    sheets_df = create_input_df(
        spark, ENTRY_SHEETS, [{"grid_pos": "3", "q1": "1:21", "q2": "80.5"}]
    )
    entries_df = normalize_entry_sheets(sheets_df.drop("abbreviation", "q3"))
    roles = FeatureRoles(
        ["grid_pos", "season", "q_best_lap_s"], ["abbreviation", "team", "tyre"]
    )
    aligned_df = align_to_training(
        entries_df, roles, ["entry_id"], {"q_best_lap_s": "quali_best_s"}
    )
    assert list(collect_single_row(aligned_df).items()) == [
        ("entry_id", 1),
        ("abbreviation", "missing"),
        ("team", None),
        ("tyre", "missing"),
        ("grid_pos", 3),
        ("season", None),
        ("q_best_lap_s", 80.5),
    ]


def test_medians_of_many_oversized_features_avoid_anti_join(spark, configure, capsys):
    configure("spark.chicane.maxGroupRows", 2)
    feature_names = [f"x{i}" for i in range(20)]
    train_df = spark.range(4).selectExpr(
        *(f"id + {name[1:]} AS {name}" for name in feature_names)
    )
    stats_df = feature_statistics.numeric_statistics(train_df, feature_names)
    stats_df.explain()
    assert "LeftAnti" not in capsys.readouterr().out
    assert values(stats_df, "fill_value") == [i + 1.5 for i in range(20)]
