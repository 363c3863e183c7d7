import pytest

from chicane.functions.durations import convert_micros_to_seconds
from chicane.operators import identity, lap_features, lap_filters
from chicane.operators.cleaning import parse_laps
from chicane.sources.tables import LAPS, SESSION_RESULTS
from tests.support import (
    assert_row_contains,
    format_duration,
    create_input_df,
    collect_single_row,
    values,
)

NAN = float("nan")


def make_lap(seconds, **overrides):
    return {"driver": "AAA", "lap_time": format_duration(seconds), **overrides}


@pytest.fixture
def grouped(spark):
    def group_laps(laps, session_code="R", drop_columns=()):
        df = create_input_df(
            spark, LAPS, [{**row, "session_code": session_code} for row in laps]
        )
        empty_results = create_input_df(spark, SESSION_RESULTS, [])
        return identity.laps_by_driver(
            parse_laps(df.drop(*drop_columns)), empty_results, session_code
        )

    return group_laps


def test_lap_driver_resolution_falls_back_to_car_number_in_race_results(spark):
    cars = [
        (1, "R", "AAA"),
        (1, "R", "AAA"),
        (1, "R", "BBB"),
        (1, "Q", "QQQ"),
        (2, "R", "CCC"),
    ]
    result_rows = [
        {
            "round_no": round_no,
            "session_code": code,
            "driver_number": 7,
            "abbreviation": name,
        }
        for round_no, code, name in cars
    ]
    laps = [
        {"driver": "own", "driver_number": 7},
        {"session_code": "Q", "driver_number": 7},
        {"round_no": 3, "driver_number": 7},
        {},
        {"session_code": "FP1", "driver": "own"},
    ]
    results = create_input_df(spark, SESSION_RESULTS, result_rows)
    resolved = identity.resolve_lap_drivers(create_input_df(spark, LAPS, laps), results)
    assert values(resolved, "lap_id", "abbreviation", "named_by") == [
        (1, "own", "driver"),
        (2, "AAA", "number"),
        (2, "BBB", "number"),
        (3, None, "none"),
        (4, None, "none"),
    ]
    driver_counts = dict(
        values(identity.build_driver_lookup(results), "abbreviation", "n_drivers")
    )
    assert driver_counts == {"AAA": 2, "BBB": 2, "CCC": 1, "QQQ": 1}


def test_laps_require_driver_or_driver_number_column(grouped):
    with pytest.raises(ValueError, match="driver or a driver_number"):
        grouped([], drop_columns=["driver", "driver_number"])


def test_race_pace_excludes_pit_lap_outlier(grouped, either_path):
    laps = grouped([make_lap(seconds) for seconds in (90, 91, 92, 93, 130)])
    assert_row_contains(
        collect_single_row(
            convert_micros_to_seconds(lap_filters.compute_race_fences(laps))
        ),
        n_timed=5,
        low_s=88,
        high_s=96,
    )
    assert_row_contains(
        collect_single_row(lap_features.race_pace(laps)),
        n_laps=4,
        race_best_lap_s=90,
        race_median_pace_s=91.5,
        race_pace_std_s=1.290994,
        race_p95_s=92.85,
        race_top3_mean_s=91,
    )


def test_fences_default_to_full_range_with_fewer_than_three_timed_laps(grouped):
    laps = grouped(
        [make_lap(39), make_lap(240), make_lap(None), make_lap(None, driver="BBB")]
    )
    fences = convert_micros_to_seconds(lap_filters.compute_race_fences(laps))
    assert values(fences, "n_timed") == [0, 2]
    assert values(fences, "p25_s", "low_s", "high_s") == [(None, 40, 240)] * 2
    assert_row_contains(
        collect_single_row(lap_features.race_pace(laps)),
        race_pace_std_s=0,
        race_top3_mean_s=240,
    )


def test_deleted_laps_widen_fences_but_are_not_valid(grouped):
    laps = grouped(
        [
            make_lap(90),
            make_lap(91),
            make_lap(92),
            make_lap(110),
            make_lap(120, deleted="yes"),
        ]
    )
    assert values(lap_filters.filter_valid_race_laps(laps).rows(), "lap_id") == [
        1,
        2,
        3,
        4,
    ]


def test_outlier_fences_are_inclusive(grouped):
    laps = grouped(
        [make_lap(seconds) for seconds in (89.799999, 90.1, 90.2, 90.3, 90.6)]
    )
    assert values(lap_filters.filter_valid_race_laps(laps).rows(), "lap_id") == [
        2,
        3,
        4,
        5,
    ]


def test_tyre_strategy(grouped, either_path):
    tyres = [
        (NAN, 3.0, "soft"),
        (1.0, 1.0, None),
        (2.0, 1.0, "SOFT"),
        (3.0, NAN, "HARD "),
    ]
    laps = [
        make_lap(90, lap_number=n, stint=stint, compound=compound)
        for n, stint, compound in tyres
    ]
    strategy = lap_features.tyre_strategy(grouped([*laps, make_lap(90, driver="BBB")]))
    known, unknown = strategy.orderBy("abbreviation").collect()
    assert_row_contains(
        known, stints=2, pit_stop_count=1, first_compound="SOFT", last_compound="soft"
    )
    assert_row_contains(known, laps_soft=1, laps_hard=0)
    assert_row_contains(
        unknown, stints=0, pit_stop_count=0, first_compound=None, laps_soft=None
    )


def test_race_features_handle_missing_optional_columns(grouped):
    missing = ["stint", "compound", "lap_number", "deleted", "speed_st"]
    features = collect_single_row(
        lap_features.race_features(
            grouped([make_lap(90), make_lap(91)], drop_columns=missing)
        )
    )
    assert_row_contains(features, race_laps=2, stints=1, laps_soft=0)
    assert_row_contains(features, last_compound=None, race_max_speed_st=None)


def test_qualifying_features(grouped, either_path):
    runs = [(29.999, "HARD"), (30, None), (30, "SOFT")]
    runs += [(81, "MEDIUM"), (200, "HARD"), (200.001, "WET")]
    laps = [
        make_lap(time, compound=tyre, is_personal_best=str(time == 81))
        for time, tyre in runs
    ]
    laps += [
        make_lap(80, driver="BBB", speed_st=NAN),
        make_lap(81, driver="BBB", compound="SOFT"),
    ]
    features = lap_features.qualifying_features(grouped(laps, "Q"))
    first, second = features.orderBy("abbreviation").collect()
    assert_row_contains(
        first, q_laps=4, q_best_lap_s=30, q_median_pace_s=55.5, q_p95_s=182.15
    )
    assert_row_contains(
        first,
        q_top3_mean_s=47,
        q_pb_rate=0.25,
        q_compounds_used=3,
        q_best_compound="SOFT",
    )
    assert_row_contains(
        second, q_best_compound=None, q_max_speed_st=None, q_top3_mean_s=80.5
    )


def test_all_laps_tied_for_best_are_flagged(grouped):
    flagged = lap_filters.with_best_lap_flag(
        grouped([make_lap(80), make_lap(81), make_lap(80)], "Q")
    )
    assert values(flagged.where("is_best"), "lap_id") == [1, 3]


def test_audit_counts_each_lap_under_first_rejection_reason(spark):
    untimed = [
        make_lap(None, driver=None, deleted="y"),
        make_lap(None, deleted="y"),
        make_lap(None),
    ]
    laps = [*untimed, make_lap(35), make_lap(220)]
    df = create_input_df(
        spark, LAPS, [{**row, "session_code": code} for code in "QR" for row in laps]
    )
    audit = lap_filters.build_rejection_audit(
        parse_laps(df), create_input_df(spark, SESSION_RESULTS, [])
    )
    qualifying, race = audit.orderBy("session_code").collect()
    for session in (qualifying, race):
        assert_row_contains(
            session, n_laps=5, n_unnamed=1, n_deleted=1, n_untimed=1, n_valid=1
        )
    assert_row_contains(qualifying, n_too_fast=0, n_too_slow=1)
    assert_row_contains(race, n_too_fast=1, n_too_slow=0)
