import pytest

from chicane.operators import catalog
from chicane.plans.manifests import audit_seasons
from chicane.sources.tables import LAPS, RACE_CALENDAR, SESSION_MANIFEST
from tests.support import (
    assert_row_contains,
    create_df,
    create_input_df,
    collect_single_row,
    values,
)


def line(table_kind, declared_rows=None, **overrides):
    return {"table_kind": table_kind, "declared_rows": declared_rows, **overrides}


def test_input_paths_use_first_manifest_entry_per_table(spark):
    entries = [
        line("results", file_path="a\\\\b\\c"),
        line("results", file_path="second"),
        line("laps"),
        line("laps", file_path="never stands in"),
        line("Results", round_no=2, file_path="wrong case"),
    ]
    input_paths = collect_single_row(
        catalog.get_event_input_paths(create_input_df(spark, SESSION_MANIFEST, entries))
    )
    assert_row_contains(input_paths, event_code="2024_1", r_results_path="a/b/c")
    assert_row_contains(input_paths, r_laps_path=None, q_laps_path=None)


def test_season_coverage(spark, folder):
    calendar_df = create_input_df(
        spark, RACE_CALENDAR, [{}, {}, {"season": 2023, "round_no": None}]
    )
    entries = [line("laps"), line("laps", 5)]
    entries += [line("laps", 9, round_no=2), line("laps", 1, season=2023)]
    manifest_df = create_input_df(
        spark, SESSION_MANIFEST, [*entries, line("ERROR", 3, season=2022)]
    )
    coverage_df = audit_seasons(calendar_df, manifest_df, folder.path)
    scheduled_df = coverage_df.where("from_calendar")
    assert values(
        scheduled_df, "season", "session_code", "table_kind", "declared_rows"
    ) == [
        (2024, "Q", "ERROR", 0),
        (2024, "R", "laps", None),
    ]
    fallback_df = coverage_df.where("NOT from_calendar")
    assert values(fallback_df, "season", "declared_rows") == [(2022, 0)] * 48

    filtered_df = audit_seasons(
        calendar_df, manifest_df, folder.path, seasons=[2024], session_codes=["S"]
    )
    assert values(filtered_df, "season", "session_code") == [(2024, "S")]


def test_reconciliation_verdicts(spark):
    declared_counts = {1: 1, 2: 7, 3: None, 4: 7, 5: 0}
    entries = [
        line("laps", row_count, round_no=round_no)
        for round_no, row_count in declared_counts.items()
    ]
    laps_df = create_input_df(
        spark, LAPS, [{"round_no": round_no} for round_no in (1, 2, 3, 6)]
    )
    manifest_df = create_input_df(spark, SESSION_MANIFEST, entries)
    reconciled_df = catalog.reconcile_manifest(manifest_df, {"laps": laps_df})
    verdicts = [verdict for _, verdict in values(reconciled_df, "round_no", "verdict")]
    assert verdicts == ["ok", "differs", "differs", "absent", "ok", "unlisted"]


def test_conform_rejects_missing_required_columns(spark):
    with pytest.raises(ValueError, match="session_manifest lacks .*file_path"):
        SESSION_MANIFEST.conform(create_df(spark, "manifest_id int", []))
